"""Range scans answered from recorded responses instead of a live service.

A range is requested slice by slice. A response that holds as many entries as the
service allows may have been cut off, so its slice is halved and both halves are
requested again. Which requests a scan makes therefore depends on the answers. It
is worked out for all ranges at once: halving is fixed arithmetic, so every
recorded request knows the wider ones it descends from, and a scan makes it exactly
if all of these were answered in full. No loop from level to level is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bodies
from ..functions.times import NS_PER_MINUTE
from ..session import scratch_path
from .joins import range_join
from .responses import OK

# Reasons a scan fails, besides an HTTP status and those of undecodable bodies.
OVERFULL = "overfull_nanosecond"
NO_RESPONSE = "no_response"
# Halvings that take any 64-bit range down to one nanosecond.
HALVINGS = 64
REQUEST = ["query", "a", "b"]


def answers(exchanges: DataFrame) -> DataFrame:
    """Each recorded request [a, b] once, decoded and written: query, a, b, status, n, fault, entries.

    Of several responses to one request the one with the lowest exchange_id counts.
    """
    first = exchanges.groupBy("query", "start_ns", "end_ns").agg(F.min_by(F.struct("status", "body"), F.struct("exchange_id", "status", "body")).alias("r"))
    ok = F.col("status") == OK
    doc = bodies.with_parsed_body(first.select("query", F.col("start_ns").alias("a"), (F.col("end_ns") - 1).alias("b"), "r.status",
                                               F.when(F.col("r.status") == OK, F.col("r.body")).alias("body")))
    fault = F.when(ok, bodies.body_fault(F.col("_doc"))).otherwise(F.concat(F.lit("http_"), "status"))
    rows = (doc.withColumn("fault", fault).select(
        *REQUEST, "status", F.when(ok, F.coalesce(bodies.entry_count(F.col("_doc")), F.lit(0))).otherwise(0).alias("n"), "fault",
        F.when(F.col("fault").isNull(), bodies.entries(F.col("_doc"))).alias("entries")))
    path = scratch_path(exchanges.sparkSession, "recorded_answers")
    rows.write.parquet(path)
    return exchanges.sparkSession.read.schema(rows.schema).parquet(path)


def wider_requests(a: Column, b: Column, slice_start: Column, slice_end: Column) -> Column:
    """The requests that halving goes through from a slice to [a, b]: ``at`` where it ends, ``path`` before it."""
    start = F.struct(F.struct(slice_start.alias("a"), slice_end.alias("b")).alias("at"),
                     F.array().cast("array<struct<a:bigint,b:bigint>>").alias("path"))

    def halve(state: Column, _: Column) -> Column:
        lo, hi = state["at"]["a"], state["at"]["b"]
        middle = lo + F.call_function("div", hi - lo, F.lit(2))
        path = F.concat(state["path"], F.array(state["at"]))

        def half(x: Column, y: Column) -> Column:
            return F.struct(F.struct(x.alias("a"), y.alias("b")).alias("at"), path.alias("path"))

        return (F.when((lo == a) & (hi == b), state).when(b <= middle, half(lo, middle))
                .when(a > middle, half(middle + 1, hi)).otherwise(state))

    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve)


def requests_made(ranges: DataFrame, answered: DataFrame, keys: list[str]) -> DataFrame:
    """keys, query, a, b, full, fault of the requests that the scan of each range makes."""
    width = F.coalesce("slice_ns", F.col("range_end") - F.col("range_start") + 1)
    slice_start = F.col("a") - F.pmod(F.col("a") - F.col("range_start"), width)
    inside = range_join(answered.drop("entries"), ranges, "query", "a", "range_start", "range_end",
                        bucket_ns=10 * NS_PER_MINUTE, hi_inclusive=True)
    found = wider_requests(F.col("a"), F.col("b"), slice_start, F.least(slice_start + width - 1, F.col("range_end")))
    full = (F.col("status") == OK) & F.coalesce(F.col("n") >= F.col("max_entries"), F.lit(False))
    known = (inside.select("*", F.explode(F.array(found)).alias("_way"))
             .where((F.col("_way.at.a") == F.col("a")) & (F.col("_way.at.b") == F.col("b")))
             .select(*keys, *REQUEST, "_way.path", (full & (F.col("a") < F.col("b"))).alias("full"),
                     F.when(full & (F.col("a") == F.col("b")), OVERFULL).when(~full, F.col("fault")).alias("fault"))).checkpoint()
    halved = known.where("full").select(*keys, F.struct("a", "b").alias("_wider"))
    never = (known.select(*keys, "a", "b", F.explode("path").alias("_wider")).join(halved, [*keys, "_wider"], "left_anti")
             .select(*keys, "a", "b").distinct())
    return known.drop("path").join(never, [*keys, "a", "b"], "left_anti")


def scan_recorded(ranges: DataFrame, answered: DataFrame, keys: list[str]) -> DataFrame:
    """keys, ts, value, fault: the entries that the scan of each range returns.

    ``ranges`` holds ``keys`` (unique), query, range_start and range_end (both
    included), slice_ns and max_entries (null: no slices, no cap); ``answered``
    comes from ``answers``. A scan succeeds as a whole: if a request fails, the
    range has one row with null ts and value and the reason of its earliest failed
    request. Reasons are ``http_<status>``, those of undecodable bodies,
    ``overfull_nanosecond`` (one nanosecond holds as many entries as a response may)
    and ``no_response`` (a request that was never recorded). A range that ends before
    it starts makes no request and has no row. Repeated entries are all kept.
    """
    made = requests_made(ranges, answered, keys).where("not full").checkpoint()
    # Answered slices don't overlap, so they cover the range exactly if none is missing.
    outcome = made.groupBy(*keys).agg(F.sum((F.col("b") - F.col("a") + 1).cast("decimal(20,0)")).alias("_covered"),
                                      F.min_by("fault", F.when(F.col("fault").isNotNull(), F.col("a"))).alias("fault"))
    length = (F.col("range_end").cast("decimal(20,0)") - F.col("range_start") + 1)
    missing = F.when(F.coalesce("_covered", F.lit(0)) < length, NO_RESPONSE)
    judged = (ranges.where("range_start <= range_end").join(outcome, keys, "left")
              .select(*keys, F.coalesce("fault", missing).alias("fault")))
    failed = judged.where(F.col("fault").isNotNull())
    entries = (made.join(failed, keys, "left_anti").select(*keys, *REQUEST)
               .join(answered.select(*REQUEST, "entries"), REQUEST)
               .select(*keys, "a", "b", F.inline("entries")).where(F.col("ts").between(F.col("a"), F.col("b"))))
    return (entries.select(*keys, "ts", "value", F.lit(None).cast("string").alias("fault"))
            .unionByName(failed.select(*keys, F.lit(None).cast("bigint").alias("ts"), F.lit(None).cast("string").alias("value"), "fault")))
