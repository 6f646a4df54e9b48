"""Text expressions: the word splitter and simple line predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(value: Column | str) -> Column:
    """Split a line into words the way a JVM ``line.split(" ")`` does.

    Splits at every single space and keeps leading and inner empty words, but
    drops empty words at the end. ``''`` gives one empty word and an all-space
    line gives none; tabs and other whitespace stay inside words. Spark's own
    ``split`` keeps trailing empty words, so trailing spaces are trimmed first
    (``rtrim`` removes only U+0020). A null line gives null (no words).
    """
    v = _col(value)
    trimmed = F.rtrim(v)
    return (F.when(v == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def contains_error(value: Column | str) -> Column:
    """True when the line contains 'error' in any ASCII letter case; false for null.

    Java regex case-insensitivity without UNICODE_CASE folds ASCII letters only.
    """
    return F.coalesce(_col(value).rlike("(?i)error"), F.lit(False))


def utf8_bytes(value: Column | str) -> Column:
    """UTF-8 byte length of a line, 0 for null."""
    return F.coalesce(F.octet_length(_col(value)), F.lit(0)).cast("bigint")


def ascii_lower(value: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character is left as it is."""
    return F.translate(_col(value), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

