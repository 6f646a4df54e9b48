"""Jobs on the shape of each stream over time, its structured lines, and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import contains_error
from ..functions.times import NS_PER_DAY, NS_PER_MINUTE, bucket_index, floor_ns, ns_to_date
from ..operators import parsing, sequences, sketches
from ..operators.labels import label_value
from ..session import scratch_path
from ..tables import read_table
from . import _sql


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def session_activity_per_stream(spark: SparkSession, folder: str, gap_ns: int = 300 * 10**9) -> DataFrame:
    """Sessions of entries per stream separated by more than five minutes of silence."""
    return sequences.sessions(_lines(spark, folder), gap_ns).select(
        "stream_id", "session_start", "session_end", "lines")


def stream_silence_gaps(spark: SparkSession, folder: str, gap_ns: int = 900 * 10**9) -> DataFrame:
    """Periods longer than fifteen minutes in which a stream logged nothing."""
    return sequences.silence_gaps(_lines(spark, folder), gap_ns)


def out_of_order_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that arrived after a newer entry of the same stream."""
    return sequences.out_of_order(_lines(spark, folder))


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute windows whose line count jumps far above the previous hour."""
    return sequences.volume_anomalies(_lines(spark, folder), 300 * 10**9, 12, 3.0)


def sliding_error_rate_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and error lines per host in ten-minute windows sliding by one minute.

    Lines are first counted per host and minute. A minute's counts enter ten
    windows and then leave them again, so running sums over these two events give
    all windows, and those between two events are spelled out at the very end.
    """
    lines = label_value(_lines(spark, folder).select("stream_id", "ts", "value"),
                        read_table(spark, folder, "log_streams"), "hostname", "host")
    minutes = (lines.groupBy("host", bucket_index("ts", NS_PER_MINUTE).alias("m"))
               .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(contains_error("value"), 1)).alias("e")))
    events = minutes.select("host", F.explode(F.array(
        F.struct((F.col("m") - 9).alias("k"), "n", "e"),
        F.struct((F.col("m") + 1).alias("k"), (-F.col("n")).alias("n"), (-F.col("e")).alias("e")))).alias("event")).select("host", "event.*")
    in_order = Window.partitionBy("host").orderBy("k")  # equal k included
    windows = events.select("host", "k", F.lead("k").over(in_order).alias("next"),
                            F.sum("n").over(in_order).alias("lines"), F.sum("e").over(in_order).alias("error_lines"))
    return (windows.where("lines > 0 and next > k")
            .select("host", "lines", "error_lines", F.explode(F.sequence("k", F.col("next") - 1)).alias("k"))
            .select("host", F.timestamp_micros(F.col("k") * F.lit(NS_PER_MINUTE // 1000)).alias("window_start"),
                    "lines", "error_lines"))


def parse_logfmt_fields(spark: SparkSession, folder: str) -> DataFrame:
    """key=value fields of logfmt lines, one row per field."""
    return parsing.parse_logfmt(_lines(spark, folder))


def parse_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """level, msg and attempt of lines that are JSON objects."""
    return parsing.parse_json(_lines(spark, folder))


def level_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Entries per declared level (logfmt or JSON) and UTC day."""
    lines = _lines(spark, folder)
    return (lines.groupBy(floor_ns("ts", NS_PER_DAY).alias("d"), parsing.declared_level(F.col("value")).alias("level"))
            .agg(F.count(F.lit(1)).alias("entries"))
            .select(ns_to_date("d").alias("day"), "level", "entries"))


def lateness_percentiles_per_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per stream."""
    delays = _lines(spark, folder).select("stream_id", (F.col("received_ns") - F.col("ts")).alias("delay"))
    return sketches.quantiles(delays, "stream_id", "delay", [0.5, 0.9, 0.99])


def distinct_words_per_host_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words per host and UTC day."""
    lines = label_value(_lines(spark, folder).select("stream_id", "ts", "value"),
                        read_table(spark, folder, "log_streams"), "hostname", "host")
    lines = lines.select("host", ns_to_date("ts").alias("day"), "value")
    return sketches.distinct_words(lines, ("host", "day")).select(
        "host", "day", F.col("distinct_words").cast("bigint").alias("distinct_words"))


def heavy_hitter_words_per_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Words making up at least one percent of a stream's tokens."""
    return sketches.frequent_words(_lines(spark, folder).select("stream_id", "value"), "stream_id", 0.01)


def frequent_words_trailing_week(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """Words with at least a thousandth of the tokens of the last seven days, for every day.

    One summary per day is written to ``summaries``, by default a fresh folder; weeks are merged from them.
    """
    path = summaries or scratch_path(spark, "daily_word_summaries")
    daily = sketches.daily_word_summaries(_lines(spark, folder))
    daily.write.mode("overwrite").parquet(path)
    return sketches.trailing_frequent_words(spark.read.schema(daily.schema).parquet(path))


def sample_lines_per_stream(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """A uniform random sample of up to ``k`` entries per stream."""
    return sketches.sample_per_key(_lines(spark, folder), "stream_id", k)


SESSION_ACTIVITY_PER_STREAM_SQL = """
WITH t AS (SELECT stream_id, ts, count(*) AS n FROM log_lines GROUP BY 1, 2),
p AS (SELECT *, lag(ts) OVER (PARTITION BY stream_id ORDER BY ts) AS prev FROM t),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 300000000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY stream_id ORDER BY ts) AS sid FROM p)
SELECT stream_id, min(ts) AS session_start, max(ts) AS session_end, sum(n)::BIGINT AS lines
FROM s GROUP BY stream_id, sid
"""

STREAM_SILENCE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT stream_id, ts FROM log_lines),
p AS (SELECT stream_id, lag(ts) OVER (PARTITION BY stream_id ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT stream_id, gap_start, gap_end, gap_end - gap_start AS gap_ns FROM p
WHERE gap_start IS NOT NULL AND gap_end - gap_start > 900000000000
"""

OUT_OF_ORDER_ENTRIES_SQL = """
WITH a AS (SELECT stream_id, received_ns, max(ts) AS mx FROM log_lines GROUP BY 1, 2),
s AS (SELECT stream_id, received_ns, max(mx) OVER (PARTITION BY stream_id ORDER BY received_ns
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM a)
SELECT l.stream_id, l.ts, l.value, l.received_ns, s.seen - l.ts AS behind_ns
FROM log_lines l JOIN s ON l.stream_id = s.stream_id AND l.received_ns = s.received_ns
WHERE s.seen > l.ts
"""

VOLUME_ANOMALIES_SQL = """
WITH c AS (SELECT stream_id, (ts - ts % 300000000000) // 300000000000 AS k, count(*) AS lines
           FROM log_lines GROUP BY 1, 2),
r AS (SELECT stream_id, min(k) AS k0, max(k) AS k1 FROM c GROUP BY 1),
d AS (SELECT r.stream_id, unnest(range(r.k0, r.k1 + 1)) AS k FROM r),
f AS (SELECT d.stream_id, d.k, coalesce(c.lines, 0) AS lines, r.k0 FROM d
      JOIN r ON d.stream_id = r.stream_id LEFT JOIN c ON c.stream_id = d.stream_id AND c.k = d.k),
w AS (SELECT *, avg(lines) OVER h AS mean, stddev_pop(lines) OVER h AS std FROM f
      WINDOW h AS (PARTITION BY stream_id ORDER BY k ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT stream_id, make_timestamp(k * 300000000) AS window_start, lines, mean, std, (lines - mean) / std AS z
FROM w WHERE k - k0 >= 12 AND std > 0 AND (lines - mean) / std > 3
"""

SLIDING_ERROR_RATE_PER_HOST_SQL = f"""
WITH m AS (SELECT s.labels['hostname'] AS host, (l.ts - l.ts % 60000000000) // 60000000000 AS m,
                  count(*) AS n, count(*) FILTER (WHERE coalesce(contains(lower(l.value), 'error'), false)) AS e
           FROM log_lines l LEFT JOIN log_streams s ON l.stream_id = s.stream_id GROUP BY 1, 2)
SELECT host, make_timestamp(k * 60000000) AS window_start, sum(n)::BIGINT AS lines, sum(e)::BIGINT AS error_lines
FROM (SELECT host, n, e, unnest(range(m - 9, m + 1)) AS k FROM m) GROUP BY host, k
"""

_LOGFMT_KEY = '[^ ="]+'
_LOGFMT_VALUE = '"[^"]*"|[^ ]*'
_LOGFMT_FIELD = f"(?:{_LOGFMT_KEY})=(?:{_LOGFMT_VALUE})(?: +|$)"

PARSE_LOGFMT_FIELDS_SQL = f"""
WITH p AS (SELECT ts, stream_id, regexp_extract(value, '^((?:{_LOGFMT_FIELD})*)', 1) AS prefix
           FROM log_lines WHERE starts_with(value, 'level=')),
f AS (SELECT ts, stream_id, regexp_extract_all(prefix, '({_LOGFMT_KEY})=({_LOGFMT_VALUE})(?: +|$)', 1) AS k,
             regexp_extract_all(prefix, '({_LOGFMT_KEY})=({_LOGFMT_VALUE})(?: +|$)', 2) AS v FROM p)
SELECT ts, stream_id, CAST(i - 1 AS INTEGER) AS pos, k[i] AS field,
       CASE WHEN regexp_full_match(v[i], '"[^"]*"') THEN v[i][2:-2] ELSE v[i] END AS field_value
FROM (SELECT *, unnest(range(1, len(k) + 1)) AS i FROM f)
"""

PARSE_JSON_LINES_SQL = """
SELECT ts, stream_id,
       CASE WHEN json_type(value, '$.level') = 'VARCHAR' THEN value ->> '$.level' END AS level,
       CASE WHEN json_type(value, '$.msg') = 'VARCHAR' THEN value ->> '$.msg' END AS msg,
       CASE WHEN json_type(value, '$.attempt') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(value ->> '$.attempt' AS BIGINT) END AS attempt
FROM log_lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

LEVEL_COUNTS_DAILY_SQL = f"""
WITH p AS (SELECT ts, value, regexp_extract(value, '^((?:{_LOGFMT_FIELD})*)', 1) AS prefix FROM log_lines),
l AS (SELECT ts, CASE
        WHEN starts_with(value, 'level=') THEN
          CASE WHEN regexp_full_match(regexp_extract_all(prefix, '({_LOGFMT_KEY})=({_LOGFMT_VALUE})(?: +|$)', 2)[1],
                                      '"[^"]*"')
               THEN regexp_extract_all(prefix, '({_LOGFMT_KEY})=({_LOGFMT_VALUE})(?: +|$)', 2)[1][2:-2]
               ELSE regexp_extract_all(prefix, '({_LOGFMT_KEY})=({_LOGFMT_VALUE})(?: +|$)', 2)[1] END
        WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.level') = 'VARCHAR'
          THEN value ->> '$.level' END AS level FROM p)
SELECT {_sql.ns_day('ts')} AS day, translate(level, '{_ASCII_UPPER}', '{_ASCII_LOWER}') AS level, count(*) AS entries
FROM l GROUP BY 1, 2
"""

HEAVY_HITTER_WORDS_PER_STREAM_SQL = f"""
WITH c AS (SELECT stream_id, value, count(*) AS count
           FROM (SELECT stream_id, unnest({_sql.tokens()}) AS value FROM log_lines) GROUP BY 1, 2),
n AS (SELECT stream_id, sum(count) AS n FROM c GROUP BY 1)
SELECT c.stream_id, c.value, c.count FROM c JOIN n ON c.stream_id = n.stream_id WHERE c.count * 100 >= n.n
"""


def log_template_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Templates of log lines (constant words, variable slots) with line counts per stream."""
    from ..operators.templates import mine_templates

    return mine_templates(_lines(spark, folder).select("stream_id", "value"))

DISTINCT_WORDS_PER_HOST_DAY_APPROX_SQL = f"""
SELECT host, day, count(DISTINCT value) AS distinct_words
FROM (SELECT s.labels['hostname'] AS host, {_sql.ns_day('l.ts')} AS day, unnest({_sql.tokens('l.value')}) AS value
      FROM log_lines l LEFT JOIN log_streams s ON l.stream_id = s.stream_id)
GROUP BY 1, 2
"""

# Exact counts; the job's may be up to a ten-thousandth of the tokens higher.
FREQUENT_WORDS_TRAILING_WEEK_SQL = f"""
WITH t AS (SELECT {_sql.ns_day('ts')} AS day, unnest({_sql.tokens()}) AS value FROM log_lines),
c AS (SELECT day, value, count(*) AS n FROM t GROUP BY 1, 2),
d AS (SELECT day, sum(n) AS n FROM c GROUP BY 1),
w AS (SELECT d.day, sum(e.n)::BIGINT AS tokens FROM d JOIN d e ON e.day BETWEEN d.day - 6 AND d.day GROUP BY 1)
SELECT w.day, c.value, sum(c.n)::BIGINT AS count, w.tokens
FROM w JOIN c ON c.day BETWEEN w.day - 6 AND w.day GROUP BY 1, 2, 4
"""
