"""Words: tokenizing log lines and counting words, bigrams and top words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import tokens


def tokenize(entries: DataFrame, keep: tuple[str, ...] = ("ts", "stream_id"),
             with_pos: bool = True) -> DataFrame:
    """One row per word of each entry: ``keep`` columns, ``pos`` (0-based) and ``value``.

    The split is a native expression followed by ``posexplode``, so it stays
    inside whole-stage code generation.
    """
    toks = tokens("value")
    if with_pos:
        return entries.select(*keep, F.posexplode(toks).alias("pos", "value"))
    return entries.select(*keep, F.explode(toks).alias("value"))


def words(entries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word (column ``value``), with the ``keep`` columns alongside."""
    return tokenize(entries, keep=keep, with_pos=False)


def word_count(entries: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every distinct word, per ``by`` group: ``*by, value, count``.

    A partial hash aggregate runs before the shuffle, so a frequent word or a
    hot group is combined map-side and never sends all its rows to one task.
    """
    return words(entries, keep=by).groupBy(*by, "value").agg(F.count(F.lit(1)).alias("count"))


def word_bigrams(entries: DataFrame) -> DataFrame:
    """Counts of neighbouring word pairs: ``first, second, count``.

    Pairs are built inside each row with ``arrays_zip`` over the word array and
    its tail, so no row-to-row window is needed.
    """
    toks = tokens("value")
    pairs = entries.select(F.explode(F.arrays_zip(
        F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))).alias("first"),
        F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))).alias("second"),
    )).alias("p"))
    return (pairs.select(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
            .groupBy("first", "second").agg(F.count(F.lit(1)).alias("count")))


def top_k(rows: DataFrame, group: str, k: int, order: list, salt_of=None, salts: int = 64) -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``order`` (a total order), with a ``rank`` column.

    Ranking runs twice: first within (group, salt) slices, keeping each
    slice's top k, then per group over those survivors only. The result is
    exact, since a group's top k are among its slices' top k, and a group
    with many rows is ranked by many tasks instead of one.
    """
    if salt_of is not None:
        salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salts)))
        first = Window.partitionBy(group, "_salt").orderBy(*order)
        rows = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_salt", "_r")
    w = Window.partitionBy(group).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .withColumn("rank", F.col("rank").cast("int"))


def top_words(counts: DataFrame, group: str, k: int, count_col: str = "count") -> DataFrame:
    """The ``k`` most frequent words per ``group``, ties by word code point order.

    ``counts`` is already aggregated (one row per group and word); see
    ``top_k`` for how a group with a huge vocabulary is spread over tasks.
    """
    ranked = top_k(counts, group, k, [F.col(count_col).desc(), F.col("value").asc()], salt_of=F.col("value"))
    return ranked.select(group, "rank", "value", count_col)
