"""Streams that wait for late entries: whole tables against reference SQL, and runs in several parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.plans import live
from loglens.session import scratch_path
from tests.compare import assert_same, duck, duck_rows, spark_rows


@pytest.mark.parametrize("tables_of", ["sf001", "odd"])
def test_entries_in_time_order(spark, request, tables_of):
    folder = request.getfixturevalue(tables_of)
    assert_same(live.time_ordered_stream(spark, folder), duck(folder), live.TIME_ORDERED_STREAM_SQL,
                ["stream_id", "position", "ts", "value", "late"])


def test_order_does_not_depend_on_micro_batches(spark, tmp_path, sf0001):
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    # Few distinct arrival times, so that parts end between equal ones.
    lines = lines.withColumn("received_ns", F.col("received_ns") - F.col("received_ns") % 7_200_000_000_000).orderBy("received_ns").checkpoint()
    rows = lines.toPandas()
    rows["run_id"] = rows["run_id"].astype("Int64")
    state, step = scratch_path(spark, "ordered"), len(rows) // 5 + 1
    (tmp_path / "log_lines.parquet").mkdir()
    for i in range(5):
        rows.iloc[i * step:(i + 1) * step].to_parquet(tmp_path / "log_lines.parquet" / f"{i}.parquet")
        if i in (1, 4):
            got = live.time_ordered_stream(spark, str(tmp_path), state, max_files_per_trigger=1)
    con = duck(str(tmp_path / "none"))
    con.execute(f"CREATE VIEW log_lines AS SELECT * FROM read_parquet('{tmp_path}/log_lines.parquet/*.parquet')")
    assert spark_rows(got) == duck_rows(con, live.TIME_ORDERED_STREAM_SQL)
    assert spark.read.parquet(f"{state}/rows").where("kind = 'released' and batch_id < 4").count() > 0


def test_skipped_entries_take_no_place(spark):
    from loglens.operators.sequences import numbered

    # Made-up entries of one stream in two hours, two of them late.
    hour = 3600 * 10**9
    rows = [(1, 5, "b", False), (1, 5, None, False), (1, 1, "a", True), (1, hour, "c", False), (1, hour, "d", True)]
    got = numbered(spark.createDataFrame(rows, "stream_id bigint, ts bigint, value string, late boolean"), skip="late")
    assert {(r["ts"], r["value"], r["position"]) for r in got.collect()} == {
        (5, None, 1), (5, "b", 2), (1, "a", None), (hour, "c", 3), (hour, "d", None)}
