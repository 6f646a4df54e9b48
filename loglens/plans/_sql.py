"""Shared fragments of the reference SQL (DuckDB dialect)."""

# Words of a line, as in loglens.functions.text.tokens.
TOKENS = ("CASE WHEN {v} = '' THEN [''] WHEN rtrim({v}, ' ') = '' THEN [] "
          "ELSE string_split(rtrim({v}, ' '), ' ') END")


def tokens(v: str = "value") -> str:
    return TOKENS.format(v=v)


def ns_floor_ts(v: str, width_ns: int) -> str:
    """Timestamp of the start of the bucket holding nanosecond time ``v``."""
    return f"make_timestamp((({v}) - (({v}) % {width_ns}) ) // 1000)"


def ns_day(v: str) -> str:
    return f"CAST(make_timestamp((({v}) - (({v}) % 86400000000000)) // 1000) AS DATE)"


ERROR_LINE = "coalesce(contains(lower(value), 'error'), false)"
