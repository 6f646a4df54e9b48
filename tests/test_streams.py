"""Offset-log jobs: batch ranges, audits and the entries each batch read."""

from __future__ import annotations

import pytest


def test_merge_replaces_only_the_batches_given(spark, tmp_path):
    from loglens.streaming.archive import merge_batches, read_archive

    def merge(*rows):
        merge_batches(spark.createDataFrame(list(rows), "checkpoint_id bigint, batch_id bigint, ts bigint, value string"),
                      path)
        return sorted(tuple(r)[:4] for r in read_archive(spark, path).collect())

    # Made-up batches; 600 of them share 256 folders, so replaced and kept ones lie side by side.
    path = str(tmp_path / "archive")
    first = [(1, b, b, "old") for b in range(600)]
    assert merge(*first) == first
    again = [(1, 5, 5, "new"), (1, 5, 6, "new")]
    want = sorted([r for r in first if r[1] != 5] + again)
    assert merge(*again) == want and merge(*again) == want


def test_merge_writes_only_its_own_rows(spark, tmp_path):
    from loglens.streaming.archive import merge_batches

    def merge(*batches):
        merge_batches(spark.createDataFrame([(1, b, b, "line") for b in batches],
                                            "checkpoint_id bigint, batch_id bigint, ts bigint, value string"), str(tmp_path / "archive"))
        return {f for f in (tmp_path / "archive").rglob("part-*.parquet")}

    # Made-up batches: enough that a replayed one shares whatever groups an archive could keep them in.
    first = merge(*range(600))
    assert first < merge(5, 6)


def test_partitions_present_are_replaced(spark, tmp_path):
    from loglens.streaming.archive import write_partition

    # Made-up rows that alternate between the two partitions.
    rows = spark.range(0, 1000, 1, 1).selectExpr("id as ts", "id % 2 = 0 as repaired")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    write_partition(rows, str(tmp_path / "archive"), "repaired")
    write_partition(rows.where("repaired and ts < 10"), str(tmp_path / "archive"), "repaired")
    got = spark.read.schema("ts bigint, repaired boolean").parquet(str(tmp_path / "archive"))
    assert got.where("repaired").count() == 5 and got.where("not repaired").count() == 500
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
