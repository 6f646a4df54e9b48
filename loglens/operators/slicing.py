"""Planning the time slices of a range scan.

A range [start, end] is cut into fixed-width slices. The server caps a
response at ``max_entries``, so a slice holding at least that many entries
is halved, [a, m] and [m+1, b] with m = a + (b - a) div 2, until every slice
holds fewer. Each time counts as an entry of the slices it would lie in after 0 to 8
halvings, so one aggregation settles eight of them; only the entries of slices
that are still over the cap then take part in the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import int_div

HALVINGS = 8


def root_slices(settings: DataFrame) -> DataFrame:
    """query_id, a, b, max_entries of the fixed-width slices of every range.

    ``slice_ns`` null means one slice over the whole range.
    """
    width = F.coalesce(F.col("slice_ns"), F.col("end_ns") - F.col("start_ns") + 1)
    n = int_div(F.col("end_ns") - F.col("start_ns"), width) + 1
    roots = settings.select("query_id", "start_ns", "end_ns", "max_entries", width.alias("w"),
                            F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)).alias("k"))
    a = F.col("start_ns") + F.col("k") * F.col("w")
    return roots.select("query_id", a.alias("a"), F.least(a + F.col("w") - 1, F.col("end_ns")).alias("b"),
                        "max_entries")


def assign_roots(counts: DataFrame, settings: DataFrame) -> DataFrame:
    """Attach each (query_id, ts, n) count to the fixed-width slice holding its ts, and to its query's cap."""
    width = F.coalesce(F.col("slice_ns"), F.col("end_ns") - F.col("start_ns") + 1)
    s = settings.select("query_id", "start_ns", "end_ns", "max_entries", width.alias("w"))
    joined = counts.join(s, "query_id")
    k = F.call_function("div", F.col("ts") - F.col("start_ns"), F.col("w"))
    a = F.col("start_ns") + k * F.col("w")
    return joined.select("query_id", "max_entries", "ts", "n",
                         F.struct(a.alias("a"), F.least(a + F.col("w") - 1, F.col("end_ns")).alias("b")).alias("slice"))


def halves(part: Column) -> tuple[Column, Column]:
    middle = part["a"] + int_div(part["b"] - part["a"], 2)
    return F.struct(part["a"].alias("a"), middle.alias("b")), F.struct((middle + 1).alias("a"), part["b"].alias("b"))


def slices_around(ts: Column, root: Column, times: Column) -> Column:
    """``root`` and the slices that hold ``ts`` after each of the halvings; one nanosecond stays as it is."""
    def halve(path: Column, _: Column) -> Column:
        lower, upper = halves(F.element_at(path, -1))
        return F.concat(path, F.array(F.when(ts <= lower["b"], lower).otherwise(upper)))

    return F.aggregate(F.when(times > 0, F.sequence(F.lit(1), times)).otherwise(F.array().cast("array<int>")), F.array(root), halve)


def plan_slices(counts: DataFrame, settings: DataFrame) -> DataFrame:
    """Final slices per query: query_id, slice_start, slice_end, entries.

    ``counts`` holds (query_id, ts, n): matching entries per query and time,
    already inside each query's range. ``settings`` holds query_id, start_ns,
    end_ns, slice_ns and max_entries. A query whose 1 ns slice still holds
    ``max_entries`` or more gives one row with null bounds and its total.
    """
    points = assign_roots(counts, settings)
    open_slices = root_slices(settings).select("query_id", F.struct("a", "b").alias("slice"))
    finals: list[DataFrame] = []
    stuck: list[DataFrame] = []
    a, b, keys = F.col("slice.a"), F.col("slice.b"), ["query_id", "slice"]
    times = F.when(F.col("max_entries").isNull(), 0).otherwise(HALVINGS)
    while True:
        points = points.withColumn("path", slices_around(F.col("ts"), F.col("slice"), times)).checkpoint()
        held = (points.select("query_id", "max_entries", "n", F.posexplode(F.array_distinct("path")).alias("depth", "slice"))
                .groupBy(*keys, "max_entries", "depth").agg(F.sum("n").alias("entries"))
                .withColumn("full", F.coalesce(F.col("entries") >= F.col("max_entries"), F.lit(False))).checkpoint())
        full = held.where("full")
        halved = full.where((a < b) & (F.col("depth") < HALVINGS)).select("query_id", F.explode(F.array(*halves(F.col("slice")))).alias("slice"))
        settled = open_slices.unionByName(halved).join(held.select(*keys, "entries", "full"), keys, "left")
        finals.append(settled.where(~F.coalesce("full", F.lit(False)))
                      .select("query_id", a.alias("a"), b.alias("b"), F.coalesce("entries", F.lit(0)).alias("entries")))
        stuck.append(full.where(a == b).select("query_id"))
        deeper = full.where((a < b) & (F.col("depth") == HALVINGS)).select(*keys)
        if deeper.isEmpty():
            break
        # These are known to be full: only their halves are open.
        open_slices = open_slices.limit(0)
        points = (points.withColumn("slice", F.element_at("path", -1)).join(deeper, keys, "left_semi")
                  .select("query_id", "max_entries", "ts", "n", "slice"))

    plan = finals[0]
    for f in finals[1:]:
        plan = plan.unionByName(f)
    failed = stuck[0]
    for s in stuck[1:]:
        failed = failed.unionByName(s)
    failed = failed.distinct()
    good = plan.join(failed, "query_id", "left_anti").select(
        "query_id", F.col("a").alias("slice_start"), F.col("b").alias("slice_end"),
        F.col("entries").cast("bigint").alias("entries"))
    totals = counts.groupBy("query_id").agg(F.sum("n").cast("bigint").alias("entries"))
    bad = failed.join(totals, "query_id", "left").select(
        "query_id", F.lit(None).cast("bigint").alias("slice_start"),
        F.lit(None).cast("bigint").alias("slice_end"),
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"))
    return good.unionByName(bad)
