"""Interval operators: merging covered ranges and finding neighbours in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequences import max_before


def merge_intervals(intervals: DataFrame, key: str = "query_id", lo: str = "start_ns",
                    hi: str = "end_ns", member: str = "request_id") -> DataFrame:
    """Merge half-open intervals [lo, hi) per key that overlap or touch.

    Returns key, cover_start, cover_end (exclusive) and ``requests``, the
    distinct ``member`` values of the merged intervals. An interval opens a new
    cover when it starts after the largest end of all that start before it. Both
    are looked up within an hour first and then in one row per hour, so no task
    orders all intervals of a key.
    """
    rows = intervals.select(key, member, lo, hi).distinct().checkpoint()
    starts = max_before(rows.groupBy(key, lo).agg(F.max(hi).alias("_end")), key, lo, "_end", "_covered")
    starts = starts.withColumn("_opens", F.when(F.col("_covered").isNull() | (F.col(lo) > F.col("_covered")), F.col(lo)))
    starts = max_before(starts, key, lo, "_opens", "_before").withColumn("cover_start", F.coalesce("_opens", "_before"))
    return (rows.join(starts.select(key, lo, "cover_start"), [key, lo]).groupBy(key, "cover_start")
            .agg(F.max(hi).alias("cover_end"), F.countDistinct(member).alias("requests")))
