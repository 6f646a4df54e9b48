"""Approximate and sampled summaries: quantiles, distinct counts, frequent words, samples."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.times import ns_to_date
from .words import words

# Words a sketch tracks; its table then has 65,536 places.
TRACKED_WORDS = 49_152


def quantiles(df: DataFrame, key: str, value: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """key, rows and one column per quantile (``p50`` for 0.5), from mergeable sketches.

    ``percentile_approx`` returns values that occur in the data and, with the
    default accuracy, ranks within 1/10,000 of the rows of the exact ones; its
    sketches combine map-side, so a hot key is never gathered in one task.
    """
    approx = F.percentile_approx(value, qs, accuracy)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), approx.alias("_q"))
    return out.select(key, "rows", *[F.col("_q")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(qs)])


def discrete_percentiles(counts: DataFrame, group: list[str], value: str, n: str, percents: list[int],
                         bucket: Column) -> DataFrame:
    """``group`` and ``p<percent>``: the smallest value that so many percent of the rows don't exceed.

    ``counts`` holds each value of a group with its number of rows ``n``. ``bucket``
    rounds values down to whole numbers. The bucket that holds a percentile is
    found from one row per bucket, and only its values are put in order, so no task
    orders all values of a group.
    """
    buckets = counts.groupBy(*group, bucket.alias("_bucket")).agg(F.sum(n).alias("_n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranks = F.explode(F.array(*[F.struct(F.lit(p).alias("percent"), F.ceil(F.col("_total") * p / 100).alias("rank")) for p in percents]))
    wanted = (buckets.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).withColumn("_total", F.sum("_n").over(whole))
              .select(*group, "_bucket", "_n", "_before", ranks.alias("_wanted"))
              .where((F.col("_wanted.rank") > F.col("_before")) & (F.col("_wanted.rank") <= F.col("_before") + F.col("_n")))
              .select(*group, "_bucket", "_before", "_wanted.*"))
    upto = Window.partitionBy(*group, "percent").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    reached = (counts.withColumn("_bucket", bucket).join(wanted, [*group, "_bucket"])
               .withColumn("_upto", F.col("_before") + F.sum(n).over(upto)).where("_upto >= rank"))
    return reached.groupBy(*group).agg(*[F.min(F.when(F.col("percent") == p, F.col(value))).alias(f"p{p}") for p in percents])


def distinct_words(entries: DataFrame, by: tuple[str, ...], rsd: float | None = None) -> DataFrame:
    """Distinct words per group.

    By default words are told apart by 64-bit hashes, which is exact but for a
    collision, in two aggregations: (group, hash) pairs are de-duplicated map-side
    and shuffled by hash, so a hot group spreads over all tasks and no task keeps
    the words themselves; then each group's pairs are counted. HyperLogLog++
    (``rsd`` given) is cheaper on shuffle but Spark's estimator is biased low
    by one or two on small groups, which breaks a 5% bound below ~40 words.
    """
    toks = words(entries, keep=by)
    if rsd is not None:
        return toks.groupBy(*by).agg(F.approx_count_distinct("value", rsd).alias("distinct_words"))
    return (toks.select(*by, F.xxhash64("value").alias("_word")).distinct().groupBy(*by)
            .agg(F.count(F.lit(1)).alias("distinct_words")))


def frequent_words(entries: DataFrame, key: str, share: float) -> DataFrame:
    """Words making up at least ``share`` of their group's tokens, with exact counts.

    Counts per (group, word) are combined map-side; the share test compares
    integers (count * 10^6 >= share * 10^6 * total) so no rounding decides it.
    """
    toks = words(entries, keep=(key,))
    counts = toks.groupBy(key, "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy(key).agg(F.sum("count").alias("_n"))
    scale = 1_000_000
    return (counts.join(totals, key)
            .where(F.col("count") * F.lit(scale) >= F.lit(int(round(share * scale))) * F.col("_n"))
            .select(key, "value", "count"))


def daily_word_summaries(entries: DataFrame) -> DataFrame:
    """day, tokens and ``words``, a sketch of the day's frequent words, from entries with ts and value.

    A sketch tracks ``TRACKED_WORDS`` words however many there are, and merges with others.
    """
    return (words(entries.select(ns_to_date("ts").alias("day"), "value"), keep=("day",)).groupBy("day")
            .agg(F.count("*").alias("tokens"), F.expr(f"approx_top_k_accumulate(value, {TRACKED_WORDS})").alias("words")))


def trailing_frequent_words(summaries: DataFrame, days: int = 7, share: float = 0.001) -> DataFrame:
    """day, value, count, tokens: words with at least ``share`` of the tokens up to each day.

    Every day that has a summary looks back over ``days`` days, itself included. A
    count is never below the exact one, and above it by at most 3.5 / 65,536 of the
    tokens: that is what a sketch of this size may have mixed up.
    """
    later = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "tokens", "words")
    merged = (later.join(summaries.select("day"), "day", "left_semi").groupBy("day")
              .agg(F.sum("tokens").alias("tokens"), F.expr("approx_top_k_combine(words)").alias("words")))
    # No more words than this can hold such a share, overestimated ones included.
    most = int(1.1 / share) + 1
    return (merged.select("day", "tokens", F.explode(F.expr(f"approx_top_k_estimate(words, {most})")).alias("found"))
            .where(F.col("found.count") >= F.lit(share) * F.col("tokens"))
            .select("day", F.col("found.item").alias("value"), F.col("found.count").alias("count"), "tokens"))


def sample_per_key(df: DataFrame, key: str, k: int, seed: int | None = None) -> DataFrame:
    """Exactly min(k, n) rows per key, uniformly without replacement.

    Every row gets a uniform random number; a key's sample is its k smallest.
    Spark cuts each task's rows to k per key before the shuffle, so a hot key
    sends k rows per task and not all of its rows.
    """
    seed = random.randrange(1 << 30) if seed is None else seed
    w = Window.partitionBy(key).orderBy("_u")
    return (df.withColumn("_u", F.rand(seed)).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= k).select(*df.columns))
