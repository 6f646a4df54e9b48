"""What every micro-batch of a streaming query did, kept as a table."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

ROW = "name string, started_at timestamp, rows_read long, duration_ms long, newest_ns long"
SEEN = "loglens_seen"


def watched(entries: DataFrame, ts: str = "ts") -> DataFrame:
    """The same stream; the newest time of each micro-batch is noted on the way, without a job of its own."""
    return entries.observe(SEEN, F.count("*").alias("rows"), F.max(ts).alias("newest_ns"))


class ProgressTable(StreamingQueryListener):
    """Writes one row per micro-batch of the queries called ``name`` below ``folder``.

    A batch that runs again after a failure is noted again; readers take the last note.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark, self.folder, self.name = spark, folder.rstrip("/"), name
        self.runs: set[str] = set()
        self.quiet = threading.Event()
        self.quiet.set()
        self.failure: Exception | None = None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.runs.add(str(event.runId))
            self.quiet.clear()

    def onQueryProgress(self, event) -> None:
        done = event.progress
        if done.name != self.name:
            return
        seen = done.observedMetrics.get(SEEN)
        row = (done.name, done.timestamp, done.numInputRows, done.batchDuration, seen["newest_ns"] if seen else None)
        try:
            (self.spark.createDataFrame([row], ROW.replace("timestamp", "string"))
             .withColumn("started_at", F.to_timestamp("started_at")).coalesce(1)
             .write.mode("append").parquet(f"{self.folder}/query_id={done.id}/batch_id={done.batchId}"))
        except Exception as failure:  # raised again where the query is awaited
            self.failure = failure

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.runs.discard(str(event.runId))
        if not self.runs:
            self.quiet.set()


@contextmanager
def progress_to(spark: SparkSession, folder: str, name: str, wait_s: float = 60) -> Iterator[ProgressTable]:
    """Queries called ``name`` that run and end inside this block leave their progress in ``folder``."""
    table = ProgressTable(spark, folder, name)
    spark.streams.addListener(table)
    try:
        yield table
        # Spark reports a little behind the query; the end of the run comes last.
        if not table.quiet.wait(wait_s):
            raise TimeoutError(f"no end of query {name!r} reported within {wait_s} s")
    finally:
        spark.streams.removeListener(table)
    if table.failure:
        raise table.failure


def progress(spark: SparkSession, folder: str) -> DataFrame:
    """One row per micro-batch: rows read, duration, newest entry and how far behind the clock it was."""
    noted = spark.read.schema(f"{ROW}, query_id string, batch_id long").parquet(folder)
    rows = (noted.groupBy("query_id", "batch_id").agg(F.max_by(F.struct(*noted.columns), "started_at").alias("last"))
            .select("last.*"))
    lag = F.unix_millis("started_at") - F.expr("newest_ns div 1000000")
    return rows.select("name", "query_id", "batch_id", "started_at", "rows_read", "duration_ms", "newest_ns", lag.alias("lag_ms"))
