"""Entry filters and ordering: label selection, time range, line filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import scratch_path
from .labels import streams_with_pairs


def select_labels(entries: DataFrame, streams: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """Entries whose stream holds every label pair exactly (case, spaces, Unicode form count).

    The matching stream ids are a small side joined with a left-semi join, so
    the entries keep their own columns and every repeated row.
    """
    ids = streams_with_pairs(streams, pairs)
    return entries.join(ids, "stream_id", "left_semi").select(*entries.columns)


def where_labels(entries: DataFrame, pairs: dict[str, str], column: str = "labels") -> DataFrame:
    """Entries that carry their own label map and hold every pair exactly."""
    if not pairs:
        raise ValueError("a label selection needs at least one name/value pair")
    cond = F.lit(True)
    for name, value in pairs.items():
        cond = cond & F.coalesce(F.element_at(column, F.lit(name)) == F.lit(value), F.lit(False))
    return entries.where(cond)


def time_range(entries: DataFrame, start_ns: int, end_ns: int, column: str = "ts") -> DataFrame:
    """Entries with ``start_ns <= ts <= end_ns`` compared as 64-bit integers.

    Literal bounds reach the parquet scan as pushed filters, so row groups
    outside the range are never read.
    """
    ts = F.col(column)
    return entries.where((ts >= F.lit(int(start_ns))) & (ts <= F.lit(int(end_ns))))


def oldest_first(entries: DataFrame) -> DataFrame:
    """Entries with ``pos``, their 1-based place by (ts, value, stream_id, received_ns).

    Values sort by code point with nulls first. Rows are shuffled once, into
    ranges that are sorted, and written with their place in the range. What each
    range adds to these places comes from one count per range, so no single task
    holds or numbers all rows. Rows equal in all four columns take consecutive
    places in either order.
    """
    order = [F.col("ts").asc(), F.col("value").asc_nulls_first(),
             F.col("stream_id").asc(), F.col("received_ns").asc()]
    cols = ["ts", "stream_id", "value", "received_ns"]
    spark = entries.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "oldest_first")
    # The id holds the partition's number above its low 33 bits and the row's place below.
    placed = (entries.select(*cols).repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()))
    placed.write.parquet(path)
    ranged = (spark.read.schema(placed.schema).parquet(path)
              .select(*cols, F.shiftright("_id", 33).alias("_range"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_place")))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).alias("_first")))
    # One row per shuffle partition: a bound the session sets.
    return ranged.join(F.broadcast(offsets), "_range").select((F.col("_first") + F.col("_place")).alias("pos"), *cols)


def line_contains(entries: DataFrame, substring: str) -> DataFrame:
    """Entries whose value contains ``substring`` exactly (case-sensitive); null never."""
    return entries.where(F.coalesce(F.col("value").contains(F.lit(substring)), F.lit(False)))


def line_matches(entries: DataFrame, pattern: str) -> DataFrame:
    """Entries whose value holds a match of the Java regex ``pattern``; null never."""
    return entries.where(F.coalesce(F.col("value").rlike(pattern), F.lit(False)))
