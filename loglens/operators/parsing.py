"""Structured log lines: logfmt fields, JSON objects and declared levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import ascii_lower
from ..functions.whole_json import whole_value

# A logfmt field: a key of characters other than space, '=' and '"', then '=',
# then a double-quoted text without quotes inside or a run of non-space
# characters, then one or more spaces or the end of the line.
_KEY = r'[^ ="]+'
_VALUE = r'"[^"]*"|[^ ]*'
# \G starts each match where the one before ended, so reading stops at the first
# text that is not a field, whatever the number of fields.
LOGFMT_FIELD = f"\\G({_KEY})=({_VALUE})(?: +|\\z)"


def is_logfmt(value: Column) -> Column:
    return F.coalesce(value.startswith("level="), F.lit(False))


def _unquote(v: Column) -> Column:
    """A quoted value without its quotes; any other value unchanged."""
    return F.when(v.rlike(r'^"[^"]*"\z'), F.regexp_extract(v, r'^"([^"]*)"\z', 1)).otherwise(v)


def logfmt_fields(value: Column) -> Column:
    """``array<struct<field, field_value>>`` of a logfmt line, read left to right.

    Parsing stops at the first text that is not a field; quotes around a
    quoted value are removed.
    """
    keys = F.regexp_extract_all(value, F.lit(LOGFMT_FIELD), 1)
    raw = F.regexp_extract_all(value, F.lit(LOGFMT_FIELD), 2)
    return F.arrays_zip(keys.alias("field"), F.transform(raw, _unquote).alias("field_value"))


def parse_logfmt(entries: DataFrame) -> DataFrame:
    """One row per logfmt field: ts, stream_id, pos, field, field_value."""
    lines = entries.where(is_logfmt(F.col("value")))
    return (lines.select("ts", "stream_id", F.posexplode(logfmt_fields(F.col("value"))).alias("pos", "f"))
            .select("ts", "stream_id", F.col("pos").cast("int").alias("pos"),
                    F.col("f.field").alias("field"), F.col("f.field_value").alias("field_value")))


_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def json_object(value: Column) -> Column:
    """VARIANT of a line that is one whole JSON object, else null.

    Only lines whose first non-whitespace character is '{' are parsed at all.
    """
    looks = F.coalesce(value.rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    doc = F.when(looks, whole_value(value))
    return F.when(F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False)), doc)


def _string_member(doc: Column, name: str) -> Column:
    v = F.try_variant_get(doc, f"$.{name}", "variant")
    return F.when(F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False)),
                  F.variant_get(v, "$", "string"))


def parse_json(entries: DataFrame) -> DataFrame:
    """ts, stream_id, level, msg, attempt of lines that are JSON objects."""
    docs = entries.select("ts", "stream_id", json_object(F.col("value")).alias("_d")).where(F.col("_d").isNotNull())
    attempt = F.try_variant_get("_d", "$.attempt", "variant")
    return docs.select(
        "ts", "stream_id",
        _string_member(F.col("_d"), "level").alias("level"),
        _string_member(F.col("_d"), "msg").alias("msg"),
        F.when(F.schema_of_variant(attempt).isin(_INTEGER_TYPES),
               F.variant_get(attempt, "$", "bigint")).alias("attempt"))


def declared_level(value: Column) -> Column:
    """The level a line declares: first logfmt field or JSON ``level``, ASCII lower-cased."""
    logfmt_level = F.get(logfmt_fields(value), 0)["field_value"]
    json_level = _string_member(json_object(value), "level")
    return ascii_lower(F.when(is_logfmt(value), logfmt_level).otherwise(json_level))
