"""Jobs over stored log entries (``log_lines``) and their streams (``log_streams``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import ascii_lower, contains_error, utf8_bytes
from ..functions.times import (NS_PER_DAY, NS_PER_HOUR, NS_PER_MINUTE, bucket_start,
                               floor_ns, ns_to_date)
from ..operators import filters, words
from ..operators.forecast import next_week
from ..operators.labels import attach_labels, label_value
from ..operators.pseudonyms import pseudonymise_addresses
from ..session import scratch_path
from ..tables import read_table
from . import _sql

DEFAULT_PAIRS = {"job": "ci", "hostname": "ci-runner-01.build.invalid"}
DEFAULT_START_NS = 1709251200000000000
DEFAULT_END_NS = 1709856000000000000


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def _streams(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_streams")


# --- selection and ordering -------------------------------------------------

def select_labels(spark: SparkSession, folder: str, pairs: dict[str, str] | None = None) -> DataFrame:
    """Entries whose stream carries every given label pair exactly."""
    return filters.select_labels(_lines(spark, folder), _streams(spark, folder),
                                 DEFAULT_PAIRS if pairs is None else pairs)


SELECT_LABELS_SQL = """
SELECT l.* FROM log_lines l
WHERE l.stream_id IN (SELECT stream_id FROM log_streams
                      WHERE labels['job'] = 'ci' AND labels['hostname'] = 'ci-runner-01.build.invalid')
"""


def time_range(spark: SparkSession, folder: str, start_ns: int = DEFAULT_START_NS,
               end_ns: int = DEFAULT_END_NS) -> DataFrame:
    """Entries with start_ns <= ts <= end_ns, both bounds included."""
    return filters.time_range(_lines(spark, folder), start_ns, end_ns)


TIME_RANGE_SQL = """
SELECT * FROM log_lines WHERE ts >= 1709251200000000000 AND ts <= 1709856000000000000
"""


def oldest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry with its 1-based place in forward (oldest first) order."""
    return filters.oldest_first(_lines(spark, folder))


OLDEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY ts, value NULLS FIRST, stream_id, received_ns) AS pos,
       ts, stream_id, value, received_ns
FROM log_lines
"""


def line_contains_filter(spark: SparkSession, folder: str, pairs: dict[str, str] | None = None,
                         substring: str = "error") -> DataFrame:
    """Entries of the selected streams whose text contains ``substring``, case-sensitive."""
    selected = filters.select_labels(_lines(spark, folder), _streams(spark, folder),
                                     {"job": "ci"} if pairs is None else pairs)
    return filters.line_contains(selected, substring).select("ts", "stream_id", "value")


LINE_CONTAINS_FILTER_SQL = """
SELECT ts, stream_id, value FROM log_lines
WHERE stream_id IN (SELECT stream_id FROM log_streams WHERE labels['job'] = 'ci')
  AND contains(value, 'error')
"""

DEFAULT_LINE_PATTERN = "timed out after [0-9]+ms|FAILED"


def line_regex_filter(spark: SparkSession, folder: str, pattern: str = DEFAULT_LINE_PATTERN) -> DataFrame:
    """Entries whose text holds a match of ``pattern`` anywhere, case-sensitive."""
    return filters.line_matches(_lines(spark, folder), pattern).select("ts", "stream_id", "value")


LINE_REGEX_FILTER_SQL = """
SELECT ts, stream_id, value FROM log_lines
WHERE regexp_matches(value, 'timed out after [0-9]+ms|FAILED')
"""


def lines_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry with its stream's label map (null for unknown streams)."""
    lines = _lines(spark, folder)
    return attach_labels(lines, _streams(spark, folder)).select(*lines.columns, "labels")


LINES_WITH_LABELS_SQL = """
SELECT l.ts, l.stream_id, l.value, l.received_ns, l.run_id, s.labels
FROM log_lines l LEFT JOIN log_streams s ON l.stream_id = s.stream_id
"""


# --- words ------------------------------------------------------------------

def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word of every entry, with its 0-based place in the line."""
    return words.tokenize(_lines(spark, folder), keep=("ts", "stream_id")) \
        .select("ts", "stream_id", F.col("pos").cast("int").alias("pos"), "value")


TOKENIZE_SQL = f"""
SELECT ts, stream_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS value
FROM (SELECT ts, stream_id, {_sql.tokens()} AS t FROM log_lines)
"""


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct word over all stored lines."""
    return words.word_count(_lines(spark, folder))


WORD_COUNT_SQL = f"""
SELECT value, count(*) AS count
FROM (SELECT unnest({_sql.tokens()}) AS value FROM log_lines)
GROUP BY value
"""


def word_bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of neighbouring word pairs over all stored lines."""
    return words.word_bigrams(_lines(spark, folder))


WORD_BIGRAM_COUNT_SQL = f"""
SELECT t[i] AS first, t[i + 1] AS second, count(*) AS count
FROM (SELECT t, unnest(range(1, len(t))) AS i FROM (SELECT {_sql.tokens()} AS t FROM log_lines))
GROUP BY 1, 2
"""


def word_count_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per host, host being the stream's ``hostname`` label (null group kept)."""
    lines = label_value(_lines(spark, folder).select("stream_id", "value"),
                        _streams(spark, folder), "hostname", "host")
    return words.word_count(lines, by=("host",))


WORD_COUNT_BY_HOST_SQL = f"""
SELECT host, value, count(*) AS count
FROM (SELECT s.labels['hostname'] AS host, unnest({_sql.tokens('l.value')}) AS value
      FROM log_lines l LEFT JOIN log_streams s ON l.stream_id = s.stream_id)
GROUP BY host, value
"""


def top_words_per_job(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty words per ``job`` label."""
    lines = label_value(_lines(spark, folder).select("stream_id", "value"),
                        _streams(spark, folder), "job", "job").where(F.col("job").isNotNull())
    counts = words.words(lines, keep=("job",)).where(F.col("value") != "") \
        .groupBy("job", "value").agg(F.count(F.lit(1)).alias("count"))
    return words.top_words(counts, "job", k)


TOP_WORDS_PER_JOB_SQL = f"""
WITH c AS (
  SELECT job, value, count(*) AS count
  FROM (SELECT s.labels['job'] AS job, unnest({_sql.tokens('l.value')}) AS value
        FROM log_lines l JOIN log_streams s ON l.stream_id = s.stream_id)
  WHERE job IS NOT NULL AND value <> ''
  GROUP BY job, value)
SELECT job, CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY job ORDER BY count DESC, value) AS rank FROM c)
WHERE rank <= 20
"""


# --- volumes and metric queries ----------------------------------------------

def line_volume_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and UTF-8 bytes per stream and minute of event time."""
    return (_lines(spark, folder)
            .groupBy("stream_id", floor_ns("ts", NS_PER_MINUTE).alias("m"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(utf8_bytes("value")).alias("bytes"))
            .select("stream_id", bucket_start("m", NS_PER_MINUTE).alias("minute_start"), "lines", "bytes"))


LINE_VOLUME_PER_MINUTE_SQL = f"""
SELECT stream_id, {_sql.ns_floor_ts('ts', 60000000000)} AS minute_start,
       count(*) AS lines, sum(coalesce(strlen(value), 0)) AS bytes
FROM log_lines GROUP BY 1, 2
"""


def count_over_time_by_job(spark: SparkSession, folder: str, window_ns: int = 300 * 10**9) -> DataFrame:
    """Entries per ``job`` label in tumbling windows of event time."""
    lines = label_value(_lines(spark, folder).select("stream_id", "ts"),
                        _streams(spark, folder), "job", "job").where(F.col("job").isNotNull())
    return (lines.groupBy("job", floor_ns("ts", window_ns).alias("w"))
            .agg(F.count(F.lit(1)).alias("entries"))
            .select("job", bucket_start("w", window_ns).alias("window_start"), "entries"))


COUNT_OVER_TIME_BY_JOB_SQL = f"""
SELECT s.labels['job'] AS job, {_sql.ns_floor_ts('l.ts', 300000000000)} AS window_start, count(*) AS entries
FROM log_lines l JOIN log_streams s ON l.stream_id = s.stream_id
WHERE s.labels['job'] IS NOT NULL
GROUP BY 1, 2
"""


def bytes_rate_per_stream_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and average bytes per second per stream and UTC hour."""
    return (_lines(spark, folder)
            .groupBy("stream_id", floor_ns("ts", NS_PER_HOUR).alias("h"))
            .agg(F.sum(utf8_bytes("value")).alias("bytes"))
            .select("stream_id", bucket_start("h", NS_PER_HOUR).alias("hour_start"), "bytes",
                    (F.col("bytes") / F.lit(3600.0)).alias("rate")))


BYTES_RATE_PER_STREAM_HOURLY_SQL = f"""
SELECT stream_id, {_sql.ns_floor_ts('ts', 3600000000000)} AS hour_start,
       sum(coalesce(strlen(value), 0)) AS bytes, sum(coalesce(strlen(value), 0)) / 3600.0 AS rate
FROM log_lines GROUP BY 1, 2
"""


def error_lines_per_host_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of error lines per host and UTC hour."""
    lines = label_value(_lines(spark, folder).select("stream_id", "ts", "value"),
                        _streams(spark, folder), "hostname", "host")
    return (lines.groupBy("host", floor_ns("ts", NS_PER_HOUR).alias("h"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(contains_error("value"), 1)).alias("error_lines"))
            .select("host", bucket_start("h", NS_PER_HOUR).alias("hour_start"), "lines", "error_lines",
                    (F.col("error_lines") / F.col("lines")).alias("error_share")))


ERROR_LINES_PER_HOST_HOUR_SQL = f"""
SELECT s.labels['hostname'] AS host, {_sql.ns_floor_ts('l.ts', 3600000000000)} AS hour_start,
       count(*) AS lines, count(*) FILTER (WHERE coalesce(contains(lower(l.value), 'error'), false)) AS error_lines,
       (count(*) FILTER (WHERE coalesce(contains(lower(l.value), 'error'), false)))::DOUBLE / count(*) AS error_share
FROM log_lines l LEFT JOIN log_streams s ON l.stream_id = s.stream_id
GROUP BY 1, 2
"""


def topk_streams_by_volume_daily(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` streams with the most bytes per UTC day."""
    daily = (_lines(spark, folder)
             .groupBy(floor_ns("ts", NS_PER_DAY).alias("d"), "stream_id")
             .agg(F.sum(utf8_bytes("value")).alias("bytes"), F.count(F.lit(1)).alias("lines")))
    ranked = words.top_k(daily, "d", k, [F.col("bytes").desc(), F.col("stream_id").asc()],
                         salt_of=F.col("stream_id"))
    return ranked.select(ns_to_date("d").alias("day"), "rank", "stream_id", "bytes", "lines")


TOPK_STREAMS_BY_VOLUME_DAILY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, stream_id, bytes, lines FROM (
  SELECT day, stream_id, bytes, lines,
         row_number() OVER (PARTITION BY day ORDER BY bytes DESC, stream_id) AS rank
  FROM (SELECT {_sql.ns_day('ts')} AS day, stream_id, sum(coalesce(strlen(value), 0)) AS bytes, count(*) AS lines
        FROM log_lines GROUP BY 1, 2))
WHERE rank <= 10
"""


def late_arrival_share_daily(spark: SparkSession, folder: str, late_ns: int = 300 * 10**9) -> DataFrame:
    """Per stream and UTC day: entries, late entries and early (clock-skewed) entries."""
    delay = F.col("received_ns") - F.col("ts")
    return (_lines(spark, folder)
            .groupBy("stream_id", floor_ns("ts", NS_PER_DAY).alias("d"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(delay > F.lit(late_ns), 1)).alias("late_lines"),
                 F.count(F.when(F.col("received_ns") < F.col("ts"), 1)).alias("early_lines"))
            .select("stream_id", ns_to_date("d").alias("day"), "lines", "late_lines",
                    (F.col("late_lines") / F.col("lines")).alias("late_share"), "early_lines"))


LATE_ARRIVAL_SHARE_DAILY_SQL = f"""
SELECT stream_id, {_sql.ns_day('ts')} AS day, count(*) AS lines,
       count(*) FILTER (WHERE received_ns - ts > 300000000000) AS late_lines,
       (count(*) FILTER (WHERE received_ns - ts > 300000000000))::DOUBLE / count(*) AS late_share,
       count(*) FILTER (WHERE received_ns < ts) AS early_lines
FROM log_lines GROUP BY 1, 2
"""


def duplicate_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries stored more than once: same stream, nanosecond and text (null equals null)."""
    return (_lines(spark, folder)
            .groupBy("stream_id", "ts", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("received_ns").alias("receipts"))
            .where(F.col("copies") >= 2))


DUPLICATE_ENTRIES_SQL = """
SELECT stream_id, ts, value, count(*) AS copies, count(DISTINCT received_ns) AS receipts
FROM log_lines GROUP BY stream_id, ts, value HAVING count(*) >= 2
"""


# --- streams and labels --------------------------------------------------------

def new_streams_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Streams first seen per UTC day and ``job`` label."""
    return (_streams(spark, folder)
            .groupBy(ns_to_date("first_seen_ns").alias("day"), F.element_at("labels", F.lit("job")).alias("job"))
            .agg(F.count(F.lit(1)).alias("new_streams")))


NEW_STREAMS_PER_DAY_SQL = f"""
SELECT {_sql.ns_day('first_seen_ns')} AS day, labels['job'] AS job, count(*) AS new_streams
FROM log_streams GROUP BY 1, 2
"""


def label_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Per label name: streams carrying it, distinct values, and entries of those streams."""
    pairs = _streams(spark, folder).select("stream_id", F.explode("labels").alias("label_name", "v"))
    per_stream = _lines(spark, folder).groupBy("stream_id").agg(F.count(F.lit(1)).alias("n"))
    joined = pairs.join(per_stream, "stream_id", "left")
    return (joined.groupBy("label_name")
            .agg(F.countDistinct("stream_id").alias("streams"),
                 F.countDistinct("v").alias("distinct_values"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("entries")))


LABEL_CARDINALITY_SQL = """
WITH p AS (SELECT stream_id, unnest(map_keys(labels)) AS label_name, unnest(map_values(labels)) AS v FROM log_streams),
     n AS (SELECT stream_id, count(*) AS n FROM log_lines GROUP BY stream_id)
SELECT label_name, count(DISTINCT p.stream_id) AS streams, count(DISTINCT v) AS distinct_values,
       coalesce(sum(n.n), 0)::BIGINT AS entries
FROM p LEFT JOIN n ON p.stream_id = n.stream_id
GROUP BY label_name
"""


def label_value_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Label values that differ only by ASCII letter case or surrounding spaces."""
    pairs = (_streams(spark, folder)
             .select("stream_id", F.explode("labels").alias("name", "value"))
             .select("stream_id",
                     ascii_lower("name").alias("name_key"),
                     ascii_lower(F.trim("value")).alias("value_key"),
                     F.concat("name", F.lit("="), "value").alias("raw")))
    return (pairs.groupBy("name_key", "value_key")
            .agg(F.array_sort(F.collect_set("raw")).alias("variants"),
                 F.countDistinct("stream_id").alias("streams"))
            .where(F.size("variants") >= 2))


LABEL_VALUE_VARIANTS_SQL = """
WITH p AS (SELECT stream_id, unnest(map_keys(labels)) AS name, unnest(map_values(labels)) AS value FROM log_streams)
SELECT lower(name) AS name_key, lower(trim(value, ' ')) AS value_key,
       list_sort(list_distinct(list(name || '=' || value))) AS variants,
       count(DISTINCT stream_id) AS streams
FROM p GROUP BY 1, 2 HAVING count(DISTINCT name || '=' || value) >= 2
"""


def export_logs_partitioned(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every entry with its labels into day/job folders and read the export back.

    ``out`` defaults to a fresh folder below ``spark.checkpoint.dir``.
    """
    from ..operators.export import export_partitioned, read_export
    target = out or scratch_path(spark, "export_logs")
    lines = _lines(spark, folder)
    export_partitioned(lines, _streams(spark, folder), target)
    return read_export(spark, target)


EXPORT_LOGS_PARTITIONED_SQL = f"""
SELECT {_sql.ns_day('l.ts')} AS day, s.labels['job'] AS job, l.ts, l.stream_id, l.value, l.received_ns, s.labels
FROM log_lines l LEFT JOIN log_streams s ON l.stream_id = s.stream_id
"""


# --- sharing and planning ---------------------------------------------------

def pseudonymised_logs(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """A copy of the log store that is safe to share: every IPv4 address has a stable pseudonym.

    The copy is written to ``table``, by default a fresh folder. With the setting
    ``spark.loglens.pseudonym.secret``, later copies use the same pseudonyms.
    """
    table = table or scratch_path(spark, "pseudonymised_logs")
    secret = spark.conf.get("spark.loglens.pseudonym.secret", None)
    copy = pseudonymise_addresses(_lines(spark, folder), secret)
    copy.write.parquet(table)
    return spark.read.schema(copy.schema).parquet(table)


FORECAST_FROM_NS = 1711065600000000000


def hourly_volume_forecast(spark: SparkSession, folder: str, start_ns: int = FORECAST_FROM_NS) -> DataFrame:
    """Lines each job is expected to log in every hour of the week from ``start_ns``."""
    lines = label_value(_lines(spark, folder).select("stream_id", "ts"), _streams(spark, folder), "job", "job")
    return next_week(lines, "job", start_ns)


HOURLY_VOLUME_FORECAST_SQL = """
WITH past AS (
  SELECT s.labels['job'] AS job, (1711065600000000000 - 1 - ts) // 604800000000000 AS back,
         CAST(make_timestamp(ts // 1000) AS TIMESTAMP) AS t
  FROM log_lines l LEFT JOIN log_streams s ON l.stream_id = s.stream_id WHERE ts < 1711065600000000000
), jobs AS (
  SELECT job, least(max(back) + 1, 4) AS weeks, count(*) FILTER (WHERE back < 4) AS n FROM past GROUP BY job
), hours AS (SELECT make_timestamp(1711065600000000 + h * 3600000000) AS hour FROM range(168) r(h))
SELECT job, hour, CASE WHEN n = 0 THEN 0.0 ELSE
         (SELECT count(*) FROM past p WHERE p.job IS NOT DISTINCT FROM j.job AND back < 4 AND dayofweek(t) = dayofweek(hour))::DOUBLE
       * (SELECT count(*) FROM past p WHERE p.job IS NOT DISTINCT FROM j.job AND back < 4 AND hour(t) = hour(j.hour))
       / (n * weeks) END AS forecast
FROM (SELECT * FROM jobs, hours) j
"""
