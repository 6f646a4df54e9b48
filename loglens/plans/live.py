"""Streaming jobs: stored entries read as a stream, with state, watermarks and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import contains_error
from ..operators.labels import label_value
from ..session import scratch_path
from ..streaming import jobs
from ..streaming.delivery import deliver, delivered
from ..streaming.ordered import order_in_time
from ..streaming.progress import progress, progress_to, watched
from ..streaming.sinks import run
from ..tables import LOG_LINES_SCHEMA, read_table, stream_table
from . import _sql
from .logs import DEFAULT_START_NS
from .queries import _PARSED

DEFAULT_HOST = "ci-runner-01.build.invalid"


def stream_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry matching a streaming query's selector from its start onward."""
    return jobs.run_stream_logs(spark, folder)


def stream_logs_to_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Matching entries streamed into a table partitioned by day, exactly once."""
    return jobs.run_stream_logs(spark, folder, table=table, by_day=True)


def ci_host_word_count_stream(spark: SparkSession, folder: str, hostname: str = DEFAULT_HOST,
                              start_ns: int = DEFAULT_START_NS) -> DataFrame:
    """Running word count of one host's log stream, re-emitted in full after every batch."""
    return jobs.host_word_count_stream(spark, folder, hostname, start_ns)


def live_tail_refresh(spark: SparkSession, folder: str, hostname: str = DEFAULT_HOST,
                      start_ns: int = DEFAULT_START_NS) -> DataFrame:
    """Print the running word table every ten seconds until caught up, as a console job would."""
    return jobs.host_word_count_stream(spark, folder, hostname, start_ns, show=20)


def error_counts_windowed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-host error counts in one-minute event-time windows; entries over ten minutes late don't count."""
    return jobs.run_error_counts(spark, folder)


def time_ordered_stream(spark: SparkSession, folder: str, state: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Entries of every stream in time order, those more than ten minutes late set aside.

    A run on the same ``state`` folder goes on with the entries that have arrived since.
    """
    lines = stream_table(spark, folder, "log_lines", LOG_LINES_SCHEMA, max_files_per_trigger)
    return order_in_time(spark, lines, state or scratch_path(spark, "time_ordered_stream"))


def error_line_feed(spark: SparkSession, folder: str, feed: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Error lines with their host, handed on as they arrive; each micro-batch appears whole or not at all.

    A run on the same ``feed`` folder adds the entries that have arrived since.
    """
    feed = feed or scratch_path(spark, "error_line_feed")
    rows = _error_lines(spark, folder, max_files_per_trigger)
    run(deliver(rows, feed).queryName(f"error_line_feed {feed}"))
    return delivered(spark, feed, rows.schema).select(*rows.columns)


def error_feed_progress(spark: SparkSession, folder: str, feed: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """What each micro-batch of the error line feed read, how long it took and how far behind it was.

    Progress is kept with the feed, so a run on the same folder adds to it.
    """
    feed = feed or scratch_path(spark, "error_line_feed")
    with progress_to(spark, f"{feed}/progress", f"error_line_feed {feed}"):
        error_line_feed(spark, folder, feed, max_files_per_trigger)
    return progress(spark, f"{feed}/progress")


def _error_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    lines = watched(stream_table(spark, folder, "log_lines", LOG_LINES_SCHEMA, max_files_per_trigger))
    errors = lines.where(contains_error("value"))
    return (label_value(errors, read_table(spark, folder, "log_streams"), "hostname", "host")
            .select("ts", "host", "value", "received_ns"))


ERROR_LINE_FEED_SQL = """
SELECT l.ts, s.labels['hostname'] AS host, l.value, l.received_ns
FROM log_lines l LEFT JOIN log_streams s ON l.stream_id = s.stream_id WHERE contains(lower(l.value), 'error')
"""

STREAM_LOGS_SQL = f"""
WITH {_PARSED.strip()}
SELECT m.query_id, l.ts, l.value
FROM parsed p JOIN matches m ON p.query_id = m.query_id JOIN log_lines l ON l.stream_id = m.stream_id
WHERE p.start_ns IS NOT NULL AND p."end" IS NULL AND l.ts >= p.start_ns
"""

STREAM_LOGS_TO_TABLE_SQL = f"""
SELECT query_id, ts, value, {_sql.ns_day('ts')} AS day FROM ({STREAM_LOGS_SQL})
"""

CI_HOST_WORD_COUNT_STREAM_SQL = f"""
SELECT value, count(*) AS count
FROM (SELECT unnest({_sql.tokens('l.value')}) AS value
      FROM log_lines l JOIN log_streams s ON l.stream_id = s.stream_id
      WHERE s.labels['hostname'] = 'ci-runner-01.build.invalid' AND l.ts >= 1709251200000000000)
GROUP BY value
"""

LIVE_TAIL_REFRESH_SQL = CI_HOST_WORD_COUNT_STREAM_SQL

# Windows that end within ten minutes of the newest entry are still open.
ERROR_COUNTS_WINDOWED_STREAM_SQL = """
WITH e AS (
  SELECT s.labels['hostname'] AS host, l.ts, l.ts // 60000000000 AS minute
  FROM log_lines l LEFT JOIN log_streams s ON l.stream_id = s.stream_id
  WHERE contains(lower(l.value), 'error') AND coalesce(l.received_ns - l.ts, 0) <= 600000000000)
SELECT host, make_timestamp(minute * 60000000) AS window_start,
       make_timestamp((minute + 1) * 60000000) AS window_end, count(*) AS errors
FROM e
WHERE (minute + 1) * 60000 <= (SELECT max(ts) // 1000000 - 600000 FROM e)
GROUP BY host, minute
"""

TIME_ORDERED_STREAM_SQL = """
WITH judged AS (
  SELECT stream_id, ts, value, coalesce(ts < max(ts) OVER (
           PARTITION BY stream_id ORDER BY received_ns RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - 600000000000, false) AS late
  FROM log_lines)
SELECT stream_id, CASE WHEN NOT late THEN row_number() OVER (
         PARTITION BY stream_id, late ORDER BY ts, value NULLS FIRST) END AS position, ts, value, late
FROM judged
"""
