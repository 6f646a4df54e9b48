"""Table access: every job reads its inputs by name from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("stream_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_ns", T.LongType()),
    T.StructField("run_id", T.LongType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

HTTP_TRIGGERS_SCHEMA = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("trigger_no", T.LongType()),
    T.StructField("clock_ns", T.LongType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its storage named, so that code outside Spark opens the same one."""
    named = spark._jvm.org.apache.hadoop.fs.Path(path)
    return named.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(named).toString()


def accept_repeated_keys(spark: SparkSession) -> None:
    """JSON objects that repeat a key are valid; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (a parquet file or folder) below ``folder``."""
    accept_repeated_keys(spark)
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with a fixed schema.

    A table stored as a single file is read through its folder with a glob
    filter, since the file stream source only watches folders.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stored = spark._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(stored).isFile():
        return reader.option("pathGlobFilter", stored.getName()).load(str(stored.getParent()))
    return reader.load(path)
