"""Inputs that used to break single operators: long lines, plan changes, empty labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.operators.export import export_partitioned, read_export
from loglens.operators.filters import oldest_first
from loglens.operators.parsing import parse_json, parse_logfmt
from loglens.session import scratch_path


def test_logfmt_line_of_many_fields(spark):
    line = "level=info " + " ".join(f"k{i}={i}" for i in range(5000))
    df = spark.createDataFrame([(1, 1, line)], "ts bigint, stream_id bigint, value string")
    rows = parse_logfmt(df).orderBy("pos").collect()
    assert len(rows) == 5001 and rows[-1]["field"] == "k4999" and rows[-1]["field_value"] == "4999"


def test_logfmt_stops_at_text_that_is_no_field(spark):
    df = spark.createDataFrame([(1, 1, 'level=info a="x y" oops b=2')], "ts bigint, stream_id bigint, value string")
    assert [(r["field"], r["field_value"]) for r in parse_logfmt(df).orderBy("pos").collect()] == \
        [("level", "info"), ("a", "x y")]


def test_json_lines_are_one_whole_object(spark):
    # Lines made up for the test.
    lines = ['{"level":"info","msg":"a"} trailing', '{"level":"info","level":"warn"}', '{"level":"info"} ', "[1]"]
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate(lines)], "ts bigint, stream_id bigint, value string")
    assert sorted(r["ts"] for r in parse_json(df).collect()) == [1, 2]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_are_unique_whatever_the_plan(spark, reuse):
    df = spark.range(20_000).select((F.col("id") % 777).alias("ts"), F.lit(1).cast("long").alias("stream_id"),
                                    F.when(F.col("id") % 5 > 0, F.col("id").cast("string")).alias("value"),
                                    F.col("id").alias("received_ns"))
    previous = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = oldest_first(df).select("pos", "ts", F.coalesce("value", F.lit("")).alias("value")).orderBy("pos").collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", previous)
    assert [r["pos"] for r in rows] == list(range(1, 20_001))
    assert [(r["ts"], r["value"]) for r in rows] == sorted((r["ts"], r["value"]) for r in rows)


def test_export_keeps_empty_job_labels_and_other_days(spark):
    day = 86_400_000_000_000
    streams = spark.createDataFrame([(1, {"job": ""}), (2, {"job": "ci"}), (3, {})], "stream_id bigint, labels map<string,string>")
    schema = "ts bigint, stream_id bigint, value string, received_ns bigint"
    path = scratch_path(spark, "export-test")
    export_partitioned(spark.createDataFrame([(1, 1, "a", 1), (1, 2, "b", 1), (day, 3, "c", 1)], schema), streams, path)
    export_partitioned(spark.createDataFrame([(2, 2, "d", 1)], schema), streams, path)
    got = sorted((r["value"], r["job"]) for r in read_export(spark, path).collect())
    assert got == [("a", ""), ("c", None), ("d", "ci")]
