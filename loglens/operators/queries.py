"""Stored source settings: validation, selector parsing and the entries a query selects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.settings import is_selector, selector_matchers, strict_long
from .labels import selector_matches


def parse_settings(queries: DataFrame) -> DataFrame:
    """Settings with typed fields: ``matchers`` (null unless a selector), ``start_ns``, ``end_ns``."""
    return queries.select(
        "*",
        selector_matchers("query").alias("matchers"),
        strict_long("start").alias("start_ns"),
        strict_long("end").alias("end_ns"),
    )


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def validate_settings(queries: DataFrame) -> DataFrame:
    """One verdict per settings row: query_id, valid, reason (first failing check).

    The token is only tested for presence; it never reaches the output.
    """
    start = strict_long("start")
    end = strict_long("end")
    reason = (F.when(_blank("query"), "missing_query")
              .when(~is_selector("query"), "bad_selector")
              .when(_blank("start"), "missing_start")
              .when(start.isNull(), "bad_start")
              .when(F.col("end").isNotNull() & end.isNull(), "bad_end")
              .when(end.isNotNull() & (end < start), "end_before_start")
              .when(_blank("endpoint") | _blank("username") | _blank("token"), "missing_connection"))
    return queries.select("query_id", reason.isNull().alias("valid"), reason.alias("reason"))


def parse_selectors(queries: DataFrame) -> DataFrame:
    """query_id, valid, matchers (pairs in text order, repeats kept; null when not valid)."""
    m = selector_matchers("query")
    return queries.select("query_id", m.isNotNull().alias("valid"), m.alias("matchers"))


def batch_queries(settings: DataFrame) -> DataFrame:
    """Parsed settings of range scans: a selector and integer start <= end."""
    return settings.where(F.col("matchers").isNotNull() & F.col("start_ns").isNotNull()
                          & F.col("end_ns").isNotNull() & (F.col("start_ns") <= F.col("end_ns")))


def stream_queries(settings: DataFrame) -> DataFrame:
    """Parsed settings of streaming reads: a selector, an integer start and no end."""
    return settings.where(F.col("matchers").isNotNull() & F.col("start_ns").isNotNull()
                          & F.col("end").isNull())


def matched_entries(lines: DataFrame, streams: DataFrame, settings: DataFrame,
                    keep: tuple[str, ...] = ("ts", "value"), lo: str | None = "start_ns",
                    hi: str | None = "end_ns", hi_inclusive: bool = True) -> DataFrame:
    """Entries of every settings row: query_id plus ``keep`` columns of matching entries.

    A stream matches a query when it holds every selector pair; the (query,
    stream) pairs with the query's bounds form a small side, broadcast when
    its size allows, so the entries are scanned once for all queries. The
    overall time bounds are pushed into the scan as literal filters.
    """
    bounds = [c for c in (lo, hi) if c]
    pairs = selector_matches(settings, streams)
    side = pairs.join(settings.select("query_id", *bounds), "query_id")
    scan = lines
    if bounds:
        limits = settings.agg(*[F.min(lo).alias("lo")] if lo else [],
                              *[F.max(hi).alias("hi")] if hi else []).first()
        if limits is None or all(v is None for v in limits):
            return lines.sparkSession.createDataFrame(
                [], "query_id bigint, " + ", ".join(f"{c} {dict(lines.dtypes)[c]}" for c in keep))
        if lo and limits["lo"] is not None:
            scan = scan.where(F.col("ts") >= F.lit(limits["lo"]))
        if hi and limits["hi"] is not None:
            scan = scan.where(F.col("ts") <= F.lit(limits["hi"]))
    cols = set(keep) | {"stream_id", "ts"}
    joined = scan.select(*[c for c in lines.columns if c in cols]).join(side, "stream_id")
    cond = F.lit(True)
    if lo:
        cond = cond & (F.col("ts") >= F.col(lo))
    if hi:
        cond = cond & ((F.col("ts") <= F.col(hi)) if hi_inclusive else (F.col("ts") < F.col(hi)))
    return joined.where(cond).select("query_id", *keep)
