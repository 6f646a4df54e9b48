"""Archives of streamed rows: keyed merges of replayed batches, and late-entry repair."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sinks import last_complete

KEYS = ["checkpoint_id", "batch_id"]
ROWS = "checkpoint_id bigint, batch_id bigint, ts bigint, value string"


@contextmanager
def _set(spark: SparkSession, name: str, value: str):
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """checkpoint_id, batch_id, ts, value of an archive; no rows before its first merge."""
    if not last_complete(spark, f"{archive}/merged"):
        return spark.createDataFrame([], ROWS)
    # The merge that each batch was last written by; rows of earlier ones, or of a merge cut short, don't count.
    newest = _merged(spark, archive).groupBy(*KEYS).agg(F.max("number").alias("number"))
    return (spark.read.schema(f"{ROWS}, number bigint").parquet(f"{archive}/rows")
            .join(newest, [*KEYS, "number"]).select(*KEYS, "ts", "value"))


def _merged(spark: SparkSession, archive: str) -> DataFrame:
    last = last_complete(spark, f"{archive}/merged")
    return spark.read.schema("checkpoint_id bigint, batch_id bigint, number bigint").parquet(
        *(f"{archive}/merged/{n}" for n in range(1, last + 1)))


def merge_batches(rows: DataFrame, archive: str) -> None:
    """Upsert rows into an archive keyed by (checkpoint_id, batch_id).

    Every key present in ``rows`` has its archive rows replaced; other keys
    stay. Merging the same batch again leaves the archive unchanged. A merge
    writes its own rows, once, and then which batches they replace, so its cost
    does not depend on what the archive holds. Replaced rows stay on disk unread.
    """
    spark = rows.sparkSession
    number = last_complete(spark, f"{archive}/merged") + 1
    written = f"{archive}/rows/number={number}"
    rows.select(*KEYS, "ts", "value").write.mode("overwrite").parquet(written)
    (spark.read.schema(ROWS).parquet(written).select(*KEYS).distinct().withColumn("number", F.lit(number).cast("bigint"))
     .write.mode("overwrite").parquet(f"{archive}/merged/{number}"))


def write_partition(rows: DataFrame, archive: str, column: str) -> None:
    """Replace the partitions of ``column`` present in ``rows``; others are kept.

    ``column`` has few values: each task keeps a file open for every one, so the
    rows are written as they come, without being sorted by ``column`` first.
    """
    spark = rows.sparkSession
    with (_set(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"),
          _set(spark, "spark.sql.maxConcurrentOutputFileWriters", "8")):
        rows.write.mode("overwrite").partitionBy(column).parquet(archive)
