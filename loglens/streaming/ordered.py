"""Live log entries put in time order.

Entries of a stream wait until no older one can still be accepted: one that lies
more than the waiting time behind the newest entry received before it is too late.
The entries that wait, and how far each stream has come, are written with every
micro-batch, so a retried or resumed one starts from the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import NS_PER_MINUTE
from ..operators.sequences import newest_before, numbered
from .sinks import last_complete, read_batches, run

ROWS = T.StructType([T.StructField("stream_id", T.LongType()), T.StructField("position", T.LongType()),
                     T.StructField("ts", T.LongType()), T.StructField("value", T.StringType()), T.StructField("kind", T.StringType())])
STREAMS = "stream_id bigint, received_ns bigint, newest bigint, seen bigint, released bigint"
LATE, RELEASED, WAITING = "late", "released", "waiting"


def order_in_time(spark: SparkSession, lines: DataFrame, folder: str, wait_ns: int = 10 * NS_PER_MINUTE) -> DataFrame:
    """stream_id, position, ts, value, late of every entry of ``lines``, each stream by itself.

    ``lines`` is a stream that delivers entries in order of ``received_ns``. An entry
    is late if its ts lies more than ``wait_ns`` before the largest ts received
    strictly earlier; it has no position and is written to a folder apart. The
    others leave by ts, then value (null first), numbered from 1. Entries that still
    wait when the input ends follow in the same order, and wait on in ``folder``, so
    that another run on it can go on. The result doesn't depend on the micro-batches.
    """
    def place(batch: DataFrame, number: int) -> None:
        known = spark.read.schema(STREAMS).parquet(f"{folder}/streams/{number - 1}") if number else spark.createDataFrame([], STREAMS)
        # What came before this batch, as two arrivals: the last one and all earlier ones.
        arrivals = (batch.select("stream_id", "received_ns", "ts")
                    .union(known.select("stream_id", "received_ns", "newest"))
                    .union(known.where("seen is not null").select("stream_id", F.col("received_ns") - 1, "seen")))
        seen = newest_before(arrivals).checkpoint()  # the rows and both tables of streams read it
        judged = (batch.join(seen.select("stream_id", "received_ns", "seen"), ["stream_id", "received_ns"])
                  .select("stream_id", "ts", "value", F.coalesce(F.col("ts") < F.col("seen") - F.lit(wait_ns), F.lit(False)).alias("late")))
        waiting = read_batches(spark, f"{folder}/rows", ROWS).where((F.col("batch_id") == number - 1) & (F.col("kind") == WAITING))
        pool = judged.union(waiting.select("stream_id", "ts", "value", F.lit(False)))
        # More entries may still come with the last arrival's time, so only what it saw counts.
        now = (seen.groupBy("stream_id").agg(F.max(F.struct("received_ns", "newest", "seen")).alias("last")).select("stream_id", "last.*")
               .join(known.select("stream_id", "released"), "stream_id", "left").na.fill(0, ["released"]))
        free = F.coalesce(F.col("ts") < F.col("seen") - F.lit(wait_ns), F.lit(False))
        placed = (numbered(pool, skip="late").join(now, "stream_id")
                  .select("stream_id", (F.col("position") + F.col("released")).alias("position"), "ts", "value",
                          F.when(F.col("late"), LATE).when(free, RELEASED).otherwise(WAITING).alias("kind")))
        placed.write.mode("overwrite").partitionBy("kind").parquet(f"{folder}/rows/batch_id={number}")
        left = (read_batches(spark, f"{folder}/rows", ROWS).where((F.col("batch_id") == number) & (F.col("kind") == RELEASED))
                .groupBy("stream_id").agg(F.max("position").alias("_last")))
        (now.join(left, "stream_id", "left").withColumn("released", F.coalesce("_last", "released")).drop("_last")
         .write.mode("overwrite").parquet(f"{folder}/streams/{number}"))

    run(lines.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(place))
    last = last_complete(spark, f"{folder}/streams")
    return (read_batches(spark, f"{folder}/rows", ROWS).where((F.col("kind") != WAITING) | (F.col("batch_id") == last))
            .select("stream_id", "position", "ts", "value", (F.col("kind") == LATE).alias("late")))
