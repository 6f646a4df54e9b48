"""Words as runs of characters other than space, tab, line and page breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
BETWEEN_WORDS = " \t\n\x0b\x0c\r"
BETWEEN_WORDS_PATTERN = "[\\x20\\x09-\\x0D]+"


def trimmed(text: Column) -> Column:
    """The text without white space at its ends; empty for null."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(BETWEEN_WORDS))


def word_list(text: Column) -> Column:
    """The words in order; an empty array for a text without words."""
    inner = trimmed(text)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, BETWEEN_WORDS_PATTERN))


def word_total(text: Column) -> Column:
    """Number of words; 0 for null."""
    inner = trimmed(text)
    return F.when(inner == "", F.lit(0)).otherwise(F.size(F.split(inner, BETWEEN_WORDS_PATTERN))).cast("long")
