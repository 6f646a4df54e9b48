"""Jobs over stored source settings (``log_queries``) and the entries they select."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import NS_PER_DAY, floor_ns, ns_to_date
from ..operators import words
from ..operators.queries import (batch_queries, matched_entries, parse_selectors, parse_settings,
                                 validate_settings)
from ..operators.slicing import plan_slices
from ..session import scratch_path
from ..tables import read_table
from . import _sql


def _settings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_settings(read_table(spark, folder, "log_queries"))


def validate_source_settings(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per settings row, checked before any read; the token never appears."""
    return validate_settings(read_table(spark, folder, "log_queries"))


def parse_selector(spark: SparkSession, folder: str) -> DataFrame:
    """Each query's label selector as name/value pairs, or not valid."""
    return parse_selectors(read_table(spark, folder, "log_queries"))


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Entries each range query selects: query_id, ts, value for start <= ts <= end."""
    settings = batch_queries(_settings(spark, folder))
    return matched_entries(read_table(spark, folder, "log_lines"), read_table(spark, folder, "log_streams"),
                           settings)


def selector_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per range query over the entries it selects."""
    return words.word_count(read_logs(spark, folder), by=("query_id",))


def entries_per_selector_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per selector query and UTC day, time settings ignored."""
    settings = _settings(spark, folder).where(F.col("matchers").isNotNull())
    entries = matched_entries(read_table(spark, folder, "log_lines"), read_table(spark, folder, "log_streams"),
                              settings, keep=("ts",), lo=None, hi=None)
    return (entries.groupBy("query_id", floor_ns("ts", NS_PER_DAY).alias("d"))
            .agg(F.count(F.lit(1)).alias("entries"))
            .select("query_id", ns_to_date("d").alias("day"), "entries"))


def sliced_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The time slices a range scan reads, each holding fewer entries than the cap."""
    settings = batch_queries(_settings(spark, folder))
    entries = matched_entries(read_table(spark, folder, "log_lines"), read_table(spark, folder, "log_streams"),
                              settings, keep=("ts",))
    counts = entries.groupBy("query_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    return plan_slices(counts, settings.select("query_id", "start_ns", "end_ns", "slice_ns", "max_entries"))


# Reference SQL. Selectors are matched by extracting the pairs with the same
# pattern and checking each against the stream's label map.
_NAME = "[A-Za-z_][A-Za-z0-9_]*"
_PAIR = _NAME + r' *= *"[^"\\]*"'
SELECTOR_RE = r"^ *\{ *" + _PAIR + r" *(, *" + _PAIR + r" *)*\} *$"
PAIR_RE = "(" + _NAME + r') *= *"([^"\\]*)"'

_PARSED = f"""
parsed AS (
  SELECT q.*,
         coalesce(regexp_matches(query, '{SELECTOR_RE}'), false) AS is_sel,
         regexp_extract_all(query, '{PAIR_RE}', 1) AS names,
         regexp_extract_all(query, '{PAIR_RE}', 2) AS vals,
         CASE WHEN regexp_full_match(start, '[+-]?[0-9]+') THEN TRY_CAST(start AS BIGINT) END AS start_ns,
         CASE WHEN regexp_full_match("end", '[+-]?[0-9]+') THEN TRY_CAST("end" AS BIGINT) END AS end_ns
  FROM log_queries q
), matches AS (
  SELECT p.query_id, s.stream_id
  FROM parsed p, log_streams s
  WHERE p.is_sel AND len(list_filter(range(1, len(p.names) + 1),
                     lambda i: coalesce(s.labels[p.names[i]] = p.vals[i], false) = false)) = 0
)"""

VALIDATE_SOURCE_SETTINGS_SQL = f"""
WITH {_PARSED.strip()}
SELECT query_id, reason IS NULL AS valid, reason FROM (
  SELECT query_id, CASE
    WHEN query IS NULL OR query = '' THEN 'missing_query'
    WHEN NOT is_sel THEN 'bad_selector'
    WHEN start IS NULL OR start = '' THEN 'missing_start'
    WHEN start_ns IS NULL THEN 'bad_start'
    WHEN "end" IS NOT NULL AND end_ns IS NULL THEN 'bad_end'
    WHEN end_ns IS NOT NULL AND end_ns < start_ns THEN 'end_before_start'
    WHEN coalesce(endpoint, '') = '' OR coalesce(username, '') = '' OR coalesce(token, '') = ''
      THEN 'missing_connection'
  END AS reason FROM parsed)
"""

PARSE_SELECTOR_SQL = f"""
WITH {_PARSED.strip()}
SELECT query_id, is_sel AS valid,
       CASE WHEN is_sel THEN list_transform(range(1, len(names) + 1),
            lambda i: {{'name': names[i], 'value': vals[i]}}) END AS matchers
FROM parsed
"""

READ_LOGS_SQL = f"""
WITH {_PARSED.strip()}
SELECT p.query_id, l.ts, l.value
FROM parsed p JOIN matches m ON p.query_id = m.query_id JOIN log_lines l ON l.stream_id = m.stream_id
WHERE p.start_ns IS NOT NULL AND p.end_ns IS NOT NULL AND p.start_ns <= p.end_ns
  AND l.ts BETWEEN p.start_ns AND p.end_ns
"""

SELECTOR_WORD_COUNT_SQL = f"""
WITH r AS ({READ_LOGS_SQL})
SELECT query_id, value, count(*) AS count
FROM (SELECT query_id, unnest({_sql.tokens()}) AS value FROM r) GROUP BY 1, 2
"""

ENTRIES_PER_SELECTOR_DAILY_SQL = f"""
WITH {_PARSED.strip()}
SELECT m.query_id, {_sql.ns_day('l.ts')} AS day, count(*) AS entries
FROM matches m JOIN log_lines l ON l.stream_id = m.stream_id
GROUP BY 1, 2
"""

SEARCH_STORED_QUERIES_SQL = r"""
WITH q AS (
  SELECT query_id, TRY_CAST(start AS BIGINT) AS lo, TRY_CAST("end" AS BIGINT) AS hi,
         regexp_extract(query, '^ *(\{[^"]*("[^"]*"[^"}]*)+\})(.*)$', ['selector', 'last', 'filters']) AS p
  FROM log_queries
  WHERE regexp_full_match(start, '[+-]?[0-9]+') AND ("end" IS NULL OR regexp_full_match("end", '[+-]?[0-9]+'))
    AND regexp_full_match(query, ' *\{ *[A-Za-z_][A-Za-z0-9_]* *(=|!=|=~|!~) *"[^"\\]*" *(, *[A-Za-z_][A-Za-z0-9_]* *(=|!=|=~|!~) *"[^"\\]*" *)*\} *((\|=|!=|\|~|!~) *"[^"\\]*" *)*')
), m AS (
  SELECT query_id, unnest(regexp_extract_all(p.selector, '([A-Za-z_][A-Za-z0-9_]*) *(=~|!~|!=|=) *"([^"]*)"', 1)) AS name,
         unnest(regexp_extract_all(p.selector, '([A-Za-z_][A-Za-z0-9_]*) *(=~|!~|!=|=) *"([^"]*)"', 2)) AS op,
         unnest(regexp_extract_all(p.selector, '([A-Za-z_][A-Za-z0-9_]*) *(=~|!~|!=|=) *"([^"]*)"', 3)) AS t
  FROM q
), s AS (
  SELECT query_id, stream_id FROM (SELECT m.*, stream_id, coalesce(labels[name], '') AS v FROM m, log_streams)
  GROUP BY 1, 2 HAVING bool_and(CASE op WHEN '=' THEN v = t WHEN '!=' THEN v <> t WHEN '=~' THEN regexp_full_match(v, t)
                                ELSE NOT regexp_full_match(v, t) END)
), f AS (
  SELECT query_id, unnest(regexp_extract_all(p.filters, '(\|=|!=|\|~|!~) *"([^"]*)"', 1)) AS op,
         unnest(regexp_extract_all(p.filters, '(\|=|!=|\|~|!~) *"([^"]*)"', 2)) AS t
  FROM q
), l AS (SELECT q.query_id, ts, value, row_number() OVER () AS row
         FROM q JOIN s USING (query_id) JOIN log_lines USING (stream_id) WHERE ts >= lo AND (hi IS NULL OR ts <= hi))
SELECT query_id, ts, value FROM l WHERE row NOT IN (
  SELECT row FROM l JOIN f USING (query_id)
  WHERE NOT coalesce(CASE op WHEN '|=' THEN contains(value, t) WHEN '!=' THEN NOT contains(value, t)
                     WHEN '|~' THEN regexp_matches(value, t) ELSE NOT regexp_matches(value, t) END, false))
"""
