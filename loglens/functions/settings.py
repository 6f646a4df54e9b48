"""Parsing of source settings: strict integers and label selectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A setting is an integer when it is an optional sign and ASCII digits, nothing
# else, within the signed 64-bit range. Spark's cast alone would also accept
# surrounding whitespace, so the shape is checked first.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Label selector grammar: '{', one or more name="value" pairs separated by
# commas, '}'. Names are letters, digits and '_' not starting with a digit;
# values hold no quote or backslash. Spaces may surround braces, names, '='
# and commas.
LABEL_NAME = r"[A-Za-z_][A-Za-z0-9_]*"
LABEL_PAIR = LABEL_NAME + r' *= *"[^"\\]*"'
SELECTOR_PATTERN = r"^ *\{ *" + LABEL_PAIR + r" *(, *" + LABEL_PAIR + r" *)*\} *\z"
PAIR_EXTRACT = "(" + LABEL_NAME + r') *= *"([^"\\]*)"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text: Column | str) -> Column:
    """The integer a setting holds, or null when it is not a strict integer."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def is_selector(query: Column | str) -> Column:
    """True when the query is a plain label selector; false for null."""
    return F.coalesce(_col(query).rlike(SELECTOR_PATTERN), F.lit(False))


def selector_matchers(query: Column | str) -> Column:
    """``array<struct<name, value>>`` of the selector's pairs in text order, or null."""
    q = _col(query)
    names = F.regexp_extract_all(q, F.lit(PAIR_EXTRACT), 1)
    values = F.regexp_extract_all(q, F.lit(PAIR_EXTRACT), 2)
    pairs = F.transform(F.arrays_zip(names.alias("name"), values.alias("value")),
                        lambda p: F.struct(p["name"].alias("name"), p["value"].alias("value")))
    return F.when(is_selector(q), pairs)
