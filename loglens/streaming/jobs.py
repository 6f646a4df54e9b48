"""Structured Streaming jobs over stored log entries read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import contains_error
from ..functions.times import ns_to_date, ns_to_timestamp
from ..operators.labels import selector_matches, streams_with_pairs
from ..operators.queries import parse_settings, stream_queries
from ..session import scratch_path
from ..tables import LOG_LINES_SCHEMA, read_table, stream_table
from .sinks import run, state_partitions
from .wordcount import run_running_word_count

STREAM_ROWS = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("ts", T.LongType()),
                            T.StructField("value", T.StringType())])


def selected_stream(lines: DataFrame, streams: DataFrame, queries: DataFrame) -> DataFrame:
    """query_id, ts, value of a stream of entries for every streaming selector query.

    Settings are checked first: only queries with a selector, an integer
    start and no end are served. The (query, stream, start) side is static
    and small, joined to the stream without shuffling it.
    """
    settings = stream_queries(parse_settings(queries))
    side = selector_matches(settings, streams).join(settings.select("query_id", "start_ns"), "query_id")
    return (lines.join(side, "stream_id")
            .where(F.col("ts") >= F.col("start_ns"))
            .select("query_id", "ts", "value"))


def stream_to_table(rows: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append a stream to a parquet table, exactly once per micro-batch.

    The file sink's own commit log decides which files belong to the table,
    so a retried batch never adds its rows twice; the checkpoint lives inside
    the table folder, so table and progress move together.
    """
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", f"{table}/_checkpoint"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run(writer)


def run_stream_logs(spark: SparkSession, folder: str, table: str | None = None,
                    by_day: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every matching entry into a table and return the table once drained.

    Rerunning on the same table resumes from its checkpoint and adds only
    entries of files that arrived since.
    """
    lines = stream_table(spark, folder, "log_lines", LOG_LINES_SCHEMA, max_files_per_trigger)
    rows = selected_stream(lines, read_table(spark, folder, "log_streams"), read_table(spark, folder, "log_queries"))
    schema = STREAM_ROWS
    if by_day:
        rows = rows.withColumn("day", ns_to_date("ts"))
        schema = T.StructType(list(STREAM_ROWS.fields) + [T.StructField("day", T.DateType())])
    target = table or scratch_path(spark, "stream_logs")
    stream_to_table(rows, target, ("day",) if by_day else ())
    return spark.read.schema(schema).parquet(target).select(*[f.name for f in schema.fields])


def host_word_count_stream(spark: SparkSession, folder: str, hostname: str, start_ns: int,
                           processing_time: str = "10 seconds", show: int = 0,
                           checkpoint: str | None = None, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word count of one host's entries from ``start_ns``, refreshed on a timer.

    The whole count table is emitted after every batch; the query stops
    cleanly once it has caught up with the input.
    """
    if not hostname:
        raise ValueError("a hostname is required")
    lines = stream_table(spark, folder, "log_lines", LOG_LINES_SCHEMA, max_files_per_trigger)
    ids = streams_with_pairs(read_table(spark, folder, "log_streams"), {"hostname": hostname})
    entries = lines.join(ids, "stream_id").where(F.col("ts") >= F.lit(int(start_ns))).select("ts", "value")
    return run_running_word_count(spark, entries, "host_word_count", checkpoint=checkpoint, out=out,
                                  processing_time=processing_time, show=show)


ERROR_WINDOWS = T.StructType([T.StructField("host", T.StringType()),
                              T.StructField("window_start", T.TimestampType()),
                              T.StructField("window_end", T.TimestampType()),
                              T.StructField("errors", T.LongType())])


def windowed_error_counts(lines: DataFrame, streams: DataFrame, window: str = "1 minute",
                          watermark_minutes: int = 10) -> DataFrame:
    """Per-host error counts of a stream of entries in event-time windows.

    An entry that reached the store more than ``watermark_minutes`` after its
    time is dropped, however the stream is cut into micro-batches; Spark's
    watermark of the same length closes the windows and frees their state.
    """
    hosts = streams.select("stream_id", F.element_at("labels", F.lit("hostname")).alias("host"))
    delay = F.coalesce(F.col("received_ns") - F.col("ts"), F.lit(0))
    return (lines.where(contains_error("value") & (delay <= F.lit(watermark_minutes * 60 * 10**9)))
            .join(hosts, "stream_id", "left")
            .withColumn("event_time", ns_to_timestamp("ts"))
            .withWatermark("event_time", f"{watermark_minutes} minutes")
            .groupBy(F.window("event_time", window), "host")
            .agg(F.count(F.lit(1)).alias("errors"))
            .select("host", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "errors"))


def run_error_counts(spark: SparkSession, folder: str, table: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append closed error windows to a table until caught up, and return the table.

    Windows newer than the watermark stay open in the table's checkpoint and
    follow in a later run, once newer entries have arrived.
    """
    table = table or scratch_path(spark, "error_counts")
    lines = stream_table(spark, folder, "log_lines", LOG_LINES_SCHEMA, max_files_per_trigger)
    with state_partitions(spark):
        stream_to_table(windowed_error_counts(lines, read_table(spark, folder, "log_streams")), table)
    return spark.read.schema(ERROR_WINDOWS).parquet(table)
