"""Log template mining: constant words with variable slots, refined over passes.

1. Words holding a digit (numbers, ids, addresses, times) become ``<*>``;
   identical masked lines count once, in however many streams they stand,
   which shrinks the input to the distinct line shapes.
2. Lines are clustered by (word count, first word). In each cluster a
   position whose words vary a lot (more than ``max_distinct`` values, and
   more than ``min_share`` of the cluster's distinct shapes) becomes a slot.
3. Lines are re-clustered by the resulting template and step 2 repeats
   within the new clusters, for ``passes`` rounds.

Every step is an aggregation or a join on small per-cluster tables; no
cluster is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SLOT = "<*>"
BROADCAST_CLUSTERS = 1_000_000


def masked_words(value) -> "F.Column":
    """Words of a line split on runs of whitespace, digit-bearing words as slots."""
    words = F.filter(F.split(F.trim(value), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.when(w.rlike("[0-9]"), F.lit(SLOT)).otherwise(w))


def has_words(value) -> "F.Column":
    """Whether ``masked_words`` finds any, without splitting the line."""
    return value.rlike(r"\S")


def _beside_lines(clusters: DataFrame) -> DataFrame:
    """A checkpointed table with one row per cluster, to be joined to lines without moving them.

    One kind of line can make up most of a log; a shuffle by cluster would send
    all of it to one task. Only a table of very many clusters is left to a shuffle.
    """
    return F.broadcast(clusters) if clusters.count() <= BROADCAST_CLUSTERS else clusters


def _slots(shapes: DataFrame, cluster: str, max_distinct: int, min_share: float) -> DataFrame:
    """cluster, slots (array of positions that vary) from distinct shapes.

    A position can't have more values than its cluster has shapes, so the words
    of small clusters are never looked at.
    """
    sizes = _beside_lines(shapes.groupBy(cluster).agg(F.count(F.lit(1)).alias("_shapes"))
                          .where(F.col("_shapes") > max_distinct).checkpoint())
    per_pos = (shapes.join(sizes, cluster, "left_semi")
               .select(cluster, F.posexplode(F.transform("words", lambda w: F.xxhash64(w))).alias("pos", "w")).distinct()
               .groupBy(cluster, "pos").agg(F.count(F.lit(1)).alias("_d")))
    varying = (per_pos.join(sizes, cluster)
               .where((F.col("_d") > max_distinct) & (F.col("_d") > F.col("_shapes") * F.lit(min_share))))
    return varying.groupBy(cluster).agg(F.collect_set("pos").alias("slots"))


def _cluster(first: bool):
    return F.xxhash64(F.size("words"), F.col("words")[0]) if first else F.xxhash64("words")


def _slot_flags(slots) -> "F.Column":
    """An array with true at every position in ``slots``, so that a word finds its own by position."""
    places = F.array_sort(slots)
    before = F.concat(F.array(F.lit(-1)), F.slice(places, F.lit(1), F.size(places) - 1))
    return F.flatten(F.zip_with(places, before, lambda at, last: F.concat(
        F.array_repeat(F.lit(False), at - last - 1), F.array(F.lit(True)))))


def _fill(shapes: DataFrame, slots: DataFrame, first: bool) -> DataFrame:
    flags = slots.select("_c", _slot_flags(F.col("slots")).alias("_flags"))
    words = F.transform("words", lambda w, pos: F.when(F.get("_flags", pos), F.lit(SLOT)).otherwise(w))
    return (shapes.withColumn("_c", _cluster(first)).join(flags, "_c", "left")
            .withColumn("words", words).drop("_flags", "_c"))


def fill_slots(shapes: DataFrame, slots: list[DataFrame]) -> DataFrame:
    """Replace masked ``words`` by their template, applying the slots of every pass in order."""
    for i, found in enumerate(slots):
        shapes = _fill(shapes, found, first=i == 0)
    return shapes


def learn_slots(entries: DataFrame, passes: int = 3, max_distinct: int = 8, min_share: float = 0.05) -> list[DataFrame]:
    """The slots that each pass finds over the distinct line shapes of all entries.

    Ends early when a pass over whole templates finds none, as later ones would
    see the same lines. Clusters are keyed by 64-bit hashes (of the word count and first word,
    later of the whole template), so a long line does not copy its text onto
    every one of its word positions.
    """
    shapes = _worded(entries).select("words").distinct().checkpoint()
    slots: list[DataFrame] = []
    for i in range(passes):
        # Each pass reads its input twice (slots and lines); the checkpoints keep
        # the plan from doubling with every pass.
        found = _slots(shapes.withColumn("_c", _cluster(i == 0)), "_c", max_distinct, min_share).checkpoint()
        if i and found.isEmpty():
            break
        slots.append(_beside_lines(found))
        shapes = _fill(shapes, slots[-1], first=i == 0).distinct().checkpoint()
    return slots


def _worded(entries: DataFrame) -> DataFrame:
    return entries.where(has_words(F.col("value"))).withColumn("words", masked_words(F.col("value")))


def mine_templates(entries: DataFrame, passes: int = 3, max_distinct: int = 8,
                   min_share: float = 0.05) -> DataFrame:
    """template_id, template, stream_id, lines for every entry with words."""
    slots = learn_slots(entries, passes, max_distinct, min_share)
    shapes = _worded(entries).groupBy("stream_id", "words").agg(F.count(F.lit(1)).alias("n"))
    template = F.concat_ws(" ", "words")
    return (fill_slots(shapes, slots).groupBy("stream_id", template.alias("template")).agg(F.sum("n").alias("lines"))
            .select(F.xxhash64("template").alias("template_id"), "template", "stream_id", "lines"))
