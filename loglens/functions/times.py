"""Exact nanosecond time arithmetic.

Times are epoch nanoseconds in BIGINT columns. A double cannot hold them
exactly, so every step here is integer arithmetic; floors use ``pmod`` so
they also hold for times before the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_US = 1_000
NS_PER_SECOND = 1_000_000_000
NS_PER_MINUTE = 60 * NS_PER_SECOND
NS_PER_HOUR = 60 * NS_PER_MINUTE
NS_PER_DAY = 24 * NS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c: Column | str, d: int) -> Column:
    """Integral division ``c div d`` (truncates; exact on BIGINT)."""
    return F.call_function("div", _col(c), F.lit(d))


def floor_ns(ts: Column | str, width_ns: int) -> Column:
    """Start of the ``width_ns`` bucket holding ``ts``, as epoch nanoseconds."""
    t = _col(ts)
    return t - F.pmod(t, F.lit(width_ns))


def bucket_index(ts: Column | str, width_ns: int) -> Column:
    """Index k of the bucket [k*width, (k+1)*width) holding ``ts``."""
    return int_div(floor_ns(ts, width_ns), width_ns)


def ns_to_timestamp(ns: Column | str) -> Column:
    """Timestamp (microseconds) of a nanosecond time, rounded down."""
    return F.timestamp_micros(int_div(floor_ns(ns, NS_PER_US), NS_PER_US))


def ns_to_date(ns: Column | str) -> Column:
    """UTC date holding a nanosecond time."""
    return F.date_from_unix_date(bucket_index(ns, NS_PER_DAY).cast("int"))


def bucket_start(ts: Column | str, width_ns: int) -> Column:
    """Timestamp of the start of the ``width_ns`` bucket holding ``ts``."""
    return ns_to_timestamp(floor_ns(ts, width_ns))


def timestamp_to_ns(ts: Column | str) -> Column:
    """Epoch nanoseconds of a timestamp column (exact, from its microseconds)."""
    return F.unix_micros(_col(ts)) * F.lit(NS_PER_US)
