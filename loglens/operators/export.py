"""Partitioned export of log entries by day and job label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import ns_to_date
from .labels import attach_labels

EXPORT_SCHEMA = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("stream_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_ns", T.LongType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("day", T.DateType()),
    T.StructField("job", T.StringType()),
])


def export_partitioned(entries: DataFrame, streams: DataFrame, path: str) -> None:
    """Write entries with labels below ``path`` as ``day=.../job=...`` folders.

    Rows are clustered by (day, job) with a rebalance, which AQE splits when
    one job holds a large share of a day, so each task writes few files and no
    task writes a hot partition alone. Overwrite is dynamic: only the partitions present in this write are
    replaced, earlier exports of other days stay. Rows without a job label go
    to Spark's default (null) partition.
    """
    spark = entries.sparkSession
    rows = (attach_labels(entries, streams)
            .select("ts", "stream_id", "value", "received_ns", "labels",
                    ns_to_date("ts").alias("day"),
                    F.element_at("labels", F.lit("job")).alias("job")))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (rows.hint("rebalance", "day", "job")
         .write.mode("overwrite").partitionBy("day", "job").parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with its fixed schema (no partition type guessing).

    Folder names can't tell an empty job label from a missing one, so ``job``
    comes from the stored labels.
    """
    df = spark.read.schema(EXPORT_SCHEMA).parquet(path).withColumn("job", F.element_at("labels", F.lit("job")))
    return df.select("day", "job", "ts", "stream_id", "value", "received_ns", "labels")
