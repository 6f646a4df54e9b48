"""A file sink that makes a micro-batch visible all at once, or not at all.

Tasks write their rows to files of their own. Only when all have finished does the
driver note the batch's files, in one small file that replaces any earlier note
of the same batch. Readers go by the notes: files of failed tasks, of lost
executors or of an attempt that was repeated later don't count.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import DataStreamWriter

from ..sources.state import open_folder, replace_file
from ..tables import full_path

NOTE = "file string, entries long, batch_id long"


@dataclass
class Written(WriterCommitMessage):
    """A task's file, None where it had no rows."""

    file: str | None
    entries: int


class DeliverySink(DataSource):
    """``format("loglens_delivery")`` with option ``path``, any folder that pyarrow can open."""

    @classmethod
    def name(cls) -> str:
        return "loglens_delivery"

    def streamWriter(self, schema: T.StructType, overwrite: bool) -> DataSourceStreamArrowWriter:
        if not self.options.get("path"):
            raise ValueError("option path is required")
        if overwrite:
            raise ValueError("only output mode append is supported")
        return _Delivery(self.options["path"].rstrip("/"))


class _Delivery(DataSourceStreamArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        name, entries, writer = f"{uuid.uuid4().hex}.parquet", 0, None
        files, folder = open_folder(f"{self.path}/files")
        try:
            for batch in iterator:
                if batch.num_rows:
                    writer = writer or pq.ParquetWriter(f"{folder}/{name}", batch.schema, filesystem=files)
                    writer.write_batch(batch)
                    entries += batch.num_rows
        finally:
            if writer:
                writer.close()
        return Written(name if writer else None, entries)

    def commit(self, messages: list[Written | None], batchId: int) -> None:
        notes = [{"file": m.file, "entries": m.entries, "batch_id": batchId} for m in messages if m and m.file]
        replace_file(f"{self.path}/batches/{batchId}.json", "".join(json.dumps(n) + "\n" for n in notes))

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        """Remove the files of this attempt; what lost tasks left behind is never read."""
        files, folder = open_folder(f"{self.path}/files")
        for message in messages:
            if message and message.file:
                files.delete_file(f"{folder}/{message.file}")


def deliver(rows: DataFrame, path: str) -> DataStreamWriter:
    """A stream writer that delivers ``rows`` below ``path``, where its checkpoint lies too."""
    path = full_path(rows.sparkSession, path)
    rows.sparkSession.dataSource.register(DeliverySink)
    return (rows.writeStream.format("loglens_delivery").outputMode("append")
            .option("path", path).option("checkpointLocation", f"{path}/checkpoint"))


def delivered(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all finished micro-batches below ``path``, with their ``batch_id``."""
    path = full_path(spark, path)
    for part in ("files", "batches"):  # a stream without any input has made neither
        open_folder(f"{path}/{part}")
    notes = spark.read.schema(NOTE).json(f"{path}/batches").select("file", "batch_id")
    files = spark.read.schema(schema).parquet(f"{path}/files")
    return files.withColumn("file", F.col("_metadata.file_name")).join(notes, "file").drop("file")
