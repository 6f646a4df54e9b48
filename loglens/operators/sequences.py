"""Per-stream sequences in time: neighbours, silences, sessions, disorder, anomalies.

A stream can hold a large share of all entries, so nothing here sorts one
stream in one task. Rows are first reduced to one row per (stream, time) and
ordered within (stream, time bucket) windows; what crosses a bucket edge comes
from a small per-bucket summary, ordered per stream over buckets only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.times import bucket_index

BUCKET_NS = 3_600_000_000_000  # one hour of event time per window partition


def with_previous(points: DataFrame, key: str, t: str, bucket_ns: int = BUCKET_NS) -> DataFrame:
    """Distinct (key, t) rows with ``prev``: the largest t of the same key below this one.

    ``points`` may hold other columns; they are kept from one row per (key, t)
    only when the caller has already made (key, t) unique.
    """
    p = points.withColumn("_b", bucket_index(t, bucket_ns))
    inside = Window.partitionBy(key, "_b").orderBy(t)
    p = p.withColumn("_prev_in", F.lag(t).over(inside))
    buckets = p.groupBy(key, "_b").agg(F.max(t).alias("_bmax"))
    over = Window.partitionBy(key).orderBy("_b")
    buckets = buckets.withColumn("_carry", F.lag("_bmax").over(over)).select(key, "_b", "_carry")
    return (p.join(buckets, [key, "_b"])
            .withColumn("prev", F.coalesce("_prev_in", "_carry"))
            .drop("_b", "_prev_in", "_carry"))


def silence_gaps(entries: DataFrame, min_gap_ns: int, key: str = "stream_id") -> DataFrame:
    """Neighbouring distinct times t1 < t2 of a stream more than ``min_gap_ns`` apart."""
    times = entries.select(key, "ts").distinct()
    n = with_previous(times, key, "ts")
    gap = F.col("ts") - F.col("prev")
    return n.where(F.col("prev").isNotNull() & (gap > F.lit(min_gap_ns))).select(
        key, F.col("prev").alias("gap_start"), F.col("ts").alias("gap_end"), gap.alias("gap_ns"))


def sessions(entries: DataFrame, gap_ns: int, key: str = "stream_id", bucket_ns: int = BUCKET_NS) -> DataFrame:
    """Bursts of activity: runs of entries with no silence longer than ``gap_ns``.

    Returns key, session_start, session_end and lines (rows, repeats included).
    """
    counts = entries.groupBy(key, "ts").agg(F.count(F.lit(1)).alias("_n"))
    n = with_previous(counts, key, "ts", bucket_ns)
    n = n.withColumn("_start", F.when(F.col("prev").isNull() | (F.col("ts") - F.col("prev") > F.lit(gap_ns)),
                                      F.col("ts")))
    n = n.withColumn("_b", bucket_index("ts", bucket_ns))
    upto = Window.partitionBy(key, "_b").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    n = n.withColumn("_start_in", F.max("_start").over(upto))
    last = n.groupBy(key, "_b").agg(F.max("_start").alias("_last_start"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("_carry", F.max("_last_start").over(before)).select(key, "_b", "_carry")
    n = n.join(last, [key, "_b"]).withColumn("session_start", F.coalesce("_start_in", "_carry"))
    return (n.groupBy(key, "session_start")
            .agg(F.max("ts").alias("session_end"), F.sum("_n").cast("bigint").alias("lines")))


def max_before(rows: DataFrame, key: str, at: str, value: str, into: str, bucket_ns: int = BUCKET_NS) -> DataFrame:
    """Add the largest ``value`` among the key's rows with a smaller ``at``; (key, at) must be unique."""
    rows = rows.withColumn("_b", bucket_index(at, bucket_ns))
    before = Window.partitionBy(key, "_b").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(key, "_b").agg(F.max(value).alias("_max")).select(key, "_b", F.max("_max").over(earlier).alias("_carry"))
    return (rows.withColumn(into, F.max(value).over(before)).join(buckets, [key, "_b"])
            .withColumn(into, F.greatest(into, "_carry")).drop("_b", "_carry"))


def newest_before(arrivals: DataFrame, key: str = "stream_id", bucket_ns: int = BUCKET_NS) -> DataFrame:
    """key, received_ns, newest, seen: the largest ts of the key's rows received then, and strictly earlier."""
    return max_before(arrivals.groupBy(key, "received_ns").agg(F.max("ts").alias("newest")), key, "received_ns", "newest", "seen", bucket_ns)


def out_of_order(entries: DataFrame, key: str = "stream_id", bucket_ns: int = BUCKET_NS) -> DataFrame:
    """Entries that arrived after a newer entry of the same stream had arrived.

    behind_ns = (largest ts among the stream's rows received strictly earlier) - ts.
    """
    return (entries.join(newest_before(entries, key, bucket_ns), [key, "received_ns"])
            .where(F.col("seen") > F.col("ts"))
            .select(key, "ts", "value", "received_ns", (F.col("seen") - F.col("ts")).alias("behind_ns")))


def numbered(entries: DataFrame, position: str = "position", key: str = "stream_id", bucket_ns: int = BUCKET_NS,
             skip: str | None = None) -> DataFrame:
    """Add each entry's place among its key's, from 1, by ts and then value (nulls first).

    Entries for which column ``skip`` is true take no place and get a null.
    """
    skipped = F.col(skip) if skip else F.lit(False)
    rows = entries.withColumn("_b", bucket_index("ts", bucket_ns))
    inside = Window.partitionBy(key, "_b").orderBy(*([skip] if skip else []), "ts", F.col("value").asc_nulls_first())
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(key, "_b").agg(F.count_if(~skipped).alias("_n"))
    sizes = sizes.select(key, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (rows.withColumn(position, F.row_number().over(inside)).join(sizes, [key, "_b"])
            .withColumn(position, F.when(~skipped, F.col(position) + F.col("_before"))).drop("_b", "_before"))


def volume_anomalies(entries: DataFrame, window_ns: int, history: int, z_min: float,
                     key: str = "stream_id") -> DataFrame:
    """Windows whose line count is more than ``z_min`` deviations above the previous ``history``.

    Counts are per window of event time; windows without entries count 0, so
    the statistics use sums over a range frame of window indexes instead of
    filling in empty windows.
    """
    counts = (entries.groupBy(key, bucket_index("ts", window_ns).alias("k"))
              .agg(F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy(key).orderBy("k").rangeBetween(-history, -1)
    first = Window.partitionBy(key)
    stats = (counts.withColumn("_s", F.coalesce(F.sum("lines").over(w), F.lit(0)))
             .withColumn("_q", F.coalesce(F.sum(F.col("lines") * F.col("lines")).over(w), F.lit(0)))
             .withColumn("_first", F.min("k").over(first))
             .where(F.col("k") - F.col("_first") >= history))
    mean = F.col("_s") / F.lit(float(history))
    # Whole numbers, so that equal counts have a deviation of exactly zero.
    spread = F.lit(history) * F.col("_q").cast("decimal(28,0)") - F.col("_s").cast("decimal(19,0)") * F.col("_s").cast("decimal(19,0)")
    stats = stats.withColumn("mean", mean).withColumn("std", F.sqrt(spread.cast("double")) / F.lit(float(history)))
    stats = stats.where(F.col("std") > 0).withColumn("z", (F.col("lines") - F.col("mean")) / F.col("std"))
    return stats.where(F.col("z") > F.lit(z_min)).select(
        key, F.timestamp_micros(F.col("k") * F.lit(window_ns // 1000)).alias("window_start"),
        "lines", "mean", "std", "z")
