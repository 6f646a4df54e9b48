"""Streaming jobs over stored entries read as file streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.plans import live as jobs
from loglens.tables import LOG_LINES_SCHEMA
from tests.compare import assert_same, duck


def test_stream_logs(spark, odd):
    assert_same(jobs.stream_logs(spark, odd), duck(odd), jobs.STREAM_LOGS_SQL)


def test_stream_logs_to_table(spark, odd):
    assert_same(jobs.stream_logs_to_table(spark, odd), duck(odd), jobs.STREAM_LOGS_TO_TABLE_SQL)


def test_host_word_count_stream(spark, sf001):
    assert_same(jobs.ci_host_word_count_stream(spark, sf001), duck(sf001), jobs.CI_HOST_WORD_COUNT_STREAM_SQL)


def test_table_sink_is_exactly_once_across_reruns(spark, odd, tmp_path):
    table = str(tmp_path / "t")
    first = jobs.stream_logs_to_table(spark, odd, table=table).count()
    again = jobs.stream_logs_to_table(spark, odd, table=table).count()
    assert first == again


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_error_windows(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(jobs.error_counts_windowed_stream(spark, folder), duck(folder), jobs.ERROR_COUNTS_WINDOWED_STREAM_SQL)


def test_late_errors_are_dropped_in_any_micro_batch(spark, tmp_path):
    from loglens.streaming.jobs import run_error_counts

    minute, folder = 60 * 10**9, str(tmp_path)
    spark.createDataFrame([(1, {"hostname": "a"})], "stream_id bigint, labels map<string,string>") \
        .write.parquet(f"{folder}/log_streams.parquet")
    # Made-up entries (minute logged, minute received): the second arrives 11 minutes late.
    for logged, received in [(0, 0), (0, 11), (0, 5), (40, 40)]:
        spark.createDataFrame([(logged * minute, 1, "error", received * minute, None)], LOG_LINES_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{folder}/log_lines.parquet")
    got = run_error_counts(spark, folder).collect()
    assert [(r["host"], r["errors"]) for r in got] == [("a", 2)]


def _split_tables(spark, src: str, dst: str, files: int, take: int) -> None:
    """Copy the small tables, and the first ``take`` of ``files`` slices of log_lines as separate files."""
    for name in ("log_streams", "log_queries"):
        spark.read.parquet(f"{src}/{name}.parquet").write.mode("overwrite").parquet(f"{dst}/{name}.parquet")
    lines = spark.read.parquet(f"{src}/log_lines.parquet").withColumn("_k", F.pmod(F.xxhash64("ts", "value"), F.lit(files)))
    for k in range(take):
        (lines.where(F.col("_k") == k).drop("_k").coalesce(1)
         .write.mode("append").parquet(f"{dst}/log_lines.parquet"))


def test_table_stream_exactly_once_over_batches_and_restart(spark, odd, tmp_path):
    from loglens.streaming import jobs as stream_jobs

    folder, table = str(tmp_path / "tables"), str(tmp_path / "table")
    _split_tables(spark, odd, folder, files=4, take=2)
    stream_jobs.run_stream_logs(spark, folder, table=table, by_day=True, max_files_per_trigger=1)
    _split_tables(spark, odd, folder, files=4, take=0)
    lines = spark.read.parquet(f"{odd}/log_lines.parquet").withColumn("_k", F.pmod(F.xxhash64("ts", "value"), F.lit(4)))
    for k in (2, 3):
        (lines.where(F.col("_k") == k).drop("_k").coalesce(1)
         .write.mode("append").parquet(f"{folder}/log_lines.parquet"))
    final = stream_jobs.run_stream_logs(spark, folder, table=table, by_day=True, max_files_per_trigger=1)
    assert_same(final, duck(odd), jobs.STREAM_LOGS_TO_TABLE_SQL)


def test_host_count_survives_restart_between_files(spark, sf001, tmp_path):
    from loglens.streaming import jobs as stream_jobs

    folder = str(tmp_path / "tables")
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    _split_tables(spark, sf001, folder, files=3, take=1)
    run = lambda: stream_jobs.host_word_count_stream(spark, folder, jobs.DEFAULT_HOST, jobs.DEFAULT_START_NS,
                                                     processing_time="1 second", checkpoint=ckpt, out=out,
                                                     max_files_per_trigger=1)
    run()
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet").withColumn("_k", F.pmod(F.xxhash64("ts", "value"), F.lit(3)))
    for k in (1, 2):
        (lines.where(F.col("_k") == k).drop("_k").coalesce(1)
         .write.mode("append").parquet(f"{folder}/log_lines.parquet"))
    assert_same(run(), duck(sf001), jobs.CI_HOST_WORD_COUNT_STREAM_SQL)


def test_operators_run_unchanged_on_streams(spark, odd, tmp_path):
    from loglens.operators import filters, words
    from loglens.tables import LOG_LINES_SCHEMA, stream_table

    streams = spark.read.parquet(f"{odd}/log_streams.parquet")
    pairs = {"job": "ci"}

    def plan(lines):
        chosen = filters.time_range(filters.select_labels(lines, streams, pairs),
                                    1709251200000000000, 1710000000000000000)
        return words.word_count(chosen)

    batch = {r["value"]: r["count"] for r in plan(spark.read.parquet(f"{odd}/log_lines.parquet")).collect()}
    q = (plan(stream_table(spark, odd, "log_lines", LOG_LINES_SCHEMA)).writeStream.outputMode("complete")
         .format("memory").queryName("same_ops").option("checkpointLocation", str(tmp_path / "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = {r["value"]: r["count"] for r in spark.sql("SELECT * FROM same_ops").collect()}
    assert streamed == batch and batch
