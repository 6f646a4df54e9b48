"""Mixing sources to target weights by repeating and thinning their documents.

A source's repetition rate is its target size over its own size. Every document
is taken floor(rate) times, and once more if a hash of its key and a seed falls
below the rate's fraction. One draw can miss the target of a source with few or
very unequal documents, so the draws of several seeds are totalled in one pass
and each source keeps the seed that comes nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .settle import settled, small_side
from .words import word_total


def source_targets(sizes: DataFrame, weights: Sequence[float], max_rate: float) -> DataFrame:
    """Target size of each source from rows (source, source_size), one per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size. No target exceeds ``max_rate`` (1 or more) times its source's
    size; what that cuts off goes to the others by weight. Ordered by the level
    at which they are full, the full sources come first, so one pass of running
    sums finds the common level of the rest.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    turn = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
               .withColumn("most", F.col("source_size") * F.lit(float(max_rate))))
    full = F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    levels = (weighed
              .withColumn("left", F.sum("source_size").over(everything) - full)
              .withColumn("level", F.col("left") / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("full_at", F.col("most") / F.col("weight")))
    # Sources after the first open one count it as full, so their levels are too low.
    common = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything)
    return (levels.withColumn("common", common)
            .select("source", "source_size",
                    F.least(F.col("most"), F.coalesce(F.col("common") * F.col("weight"), F.col("most"))).alias("target")))


def draw(key: str, seed: Column) -> Column:
    """A hash of key and seed as a number from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), seed), 11) / F.lit(float(1 << 53))


def with_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), key: str = "doc_id", text: str = "text",
                source: str = "source", max_rate: float = 3.0, seeds: int = 32) -> DataFrame:
    """Add how often the mix takes each row: ``__size`` (words), ``__source_size``, ``__target``, ``__copies``.

    Documents without words are drawn like the others of their source; a source
    without any words gets no copies. Rows with equal keys draw alike, null keys
    too. The result depends only on keys, sources and texts, so reruns agree.
    Three passes over ``docs``: source sizes, totals by seed, the rows themselves.
    """
    sized = docs.withColumn("__size", word_total(F.col(text)))
    totals = sized.groupBy(F.col(source).alias("source")).agg(F.sum("__size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = settled(source_targets(totals, weights, max_rate).withColumn("rate", rate)
                    .withColumn("whole", F.floor("rate").cast("int"))
                    .withColumn("part", F.col("rate") - F.floor("rate")))

    drawn = (sized.select(F.col(source).alias("name"), F.col(key).alias("key"), "__size")
             .join(small_side(rates), F.col("name").eqNullSafe(F.col("source"))))
    extra = [F.sum(F.when(draw("key", F.lit(s)) < F.col("part"), F.col("__size")).otherwise(0)) for s in range(seeds)]
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{s}") - missing), F.lit(s).alias("seed"))
                                    for s in range(seeds)]))["seed"]
    seeded = settled(drawn.groupBy("source", "source_size", "target", "whole", "part")
                     .agg(*[total.alias(f"s{s}") for s, total in enumerate(extra)])
                     .select(F.col("source").alias("__source"), F.col("source_size").alias("__source_size"),
                             F.col("target").alias("__target"), F.col("whole").alias("__whole"),
                             F.col("part").alias("__part"), nearest.alias("__seed")))
    return (sized.join(small_side(seeded), F.col(source).eqNullSafe(F.col("__source")))
            .withColumn("__copies", F.col("__whole") + (draw(key, F.col("__seed")) < F.col("__part")).cast("int"))
            .drop("__source", "__whole", "__part", "__seed"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), key: str = "doc_id", text: str = "text",
                source: str = "source", max_rate: float = 3.0) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, its columns unchanged."""
    return (with_copies(docs, weights, key, text, source, max_rate)
            .where(F.col("__copies") > 0)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
