"""The file sink with commits, and the table of what each micro-batch did."""

from __future__ import annotations

import glob
import os

import pytest

from loglens.plans import live as jobs
from loglens.streaming import delivery
from loglens.tables import LOG_LINES_SCHEMA
from tests.compare import assert_same, duck

MINUTE = 60 * 10**9


def _arrive(spark, folder: str, *minutes: int) -> None:
    """One file of made-up error lines, one for each minute."""
    spark.createDataFrame([(m * MINUTE, 1, f"error {m}", m * MINUTE, None) for m in minutes], LOG_LINES_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{folder}/log_lines.parquet")


@pytest.fixture
def tables(spark, tmp_path) -> str:
    spark.createDataFrame([(1, {"hostname": "a"})], "stream_id bigint, labels map<string,string>") \
        .write.parquet(f"{tmp_path}/tables/log_streams.parquet")
    return f"{tmp_path}/tables"


def _lines(feed) -> list[str]:
    return sorted(r["value"] for r in feed.collect())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_error_line_feed(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(jobs.error_line_feed(spark, folder), duck(folder), jobs.ERROR_LINE_FEED_SQL, ["ts", "host", "value", "received_ns"])


def test_failure_before_the_commit_neither_loses_nor_doubles(spark, tables, tmp_path):
    feed = f"{tmp_path}/feed"
    _arrive(spark, tables, 1, 2)
    jobs.error_line_feed(spark, tables, feed)
    _arrive(spark, tables, 3, 3)
    blocked = f"{feed}/batches/.1.json.tmp"
    os.mkdir(blocked)  # the second batch's note can't be written
    with pytest.raises(Exception):
        jobs.error_line_feed(spark, tables, feed)
    schema = jobs._error_lines(spark, tables, None).schema
    assert _lines(delivery.delivered(spark, feed, schema)) == ["error 1", "error 2"]
    os.rmdir(blocked)
    assert _lines(jobs.error_line_feed(spark, tables, feed)) == ["error 1", "error 2", "error 3", "error 3"]


def test_batch_repeated_after_its_commit_counts_once(spark, tables, tmp_path):
    feed = f"{tmp_path}/feed"
    _arrive(spark, tables, 1, 2)
    jobs.error_line_feed(spark, tables, feed)
    # As if the process had ended after the sink's commit and before Spark's own.
    for note in glob.glob(f"{feed}/checkpoint/commits/*0*"):
        os.remove(note)
    for note in glob.glob(f"{feed}/checkpoint/commits/.*0*"):
        os.remove(note)
    assert _lines(jobs.error_line_feed(spark, tables, feed)) == ["error 1", "error 2"]
    assert len(glob.glob(f"{feed}/files/*.parquet")) == 2


def test_files_of_an_aborted_batch_go(tmp_path):
    import pyarrow as pa

    writer = delivery._Delivery(f"{tmp_path}/feed")
    kept, dropped = (writer.write(iter([pa.record_batch({"value": [1, 2]})])) for _ in range(2))
    assert writer.write(iter([])) == delivery.Written(None, 0)
    writer.commit([kept, None], 0)
    writer.abort([dropped, None, delivery.Written(None, 0)], 1)
    assert os.listdir(f"{tmp_path}/feed/files") == [kept.file]


def test_feed_without_entries(spark, tables):
    spark.createDataFrame([], LOG_LINES_SCHEMA).write.parquet(f"{tables}/log_lines.parquet")
    assert _lines(jobs.error_line_feed(spark, tables)) == []


def test_only_appending_to_a_path(spark):
    with pytest.raises(ValueError):
        delivery.DeliverySink({}).streamWriter(LOG_LINES_SCHEMA, False)
    with pytest.raises(ValueError):
        delivery.DeliverySink({"path": "x"}).streamWriter(LOG_LINES_SCHEMA, True)


def test_progress_has_one_row_per_batch_also_after_a_restart(spark, tables, tmp_path):
    feed = f"{tmp_path}/feed"
    _arrive(spark, tables, 1, 2)
    _arrive(spark, tables, 5)
    assert jobs.error_feed_progress(spark, tables, feed, max_files_per_trigger=1).count() == 2
    _arrive(spark, tables, 4, 3, 3)
    rows = jobs.error_feed_progress(spark, tables, feed, max_files_per_trigger=1).orderBy("batch_id").collect()
    assert [r["batch_id"] for r in rows] == [0, 1, 2]
    assert sorted((r["rows_read"], r["newest_ns"]) for r in rows) == [(1, 5 * MINUTE), (2, 2 * MINUTE), (3, 4 * MINUTE)]
    assert len({r["query_id"] for r in rows}) == 1
    for r in rows:
        assert r["duration_ms"] > 0 and r["lag_ms"] == round(r["started_at"].timestamp() * 1000) - r["newest_ns"] // 10**6
