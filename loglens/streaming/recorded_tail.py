"""Log streams driven by a recorded clock and answered from recorded responses.

Every trigger of a source reads from where the one before ended to the clock, in
whole seconds. Triggers arrive as a file stream. How far each source has read is
kept in Spark's state store in the query's checkpoint, so a run that stops and
starts again goes on where it was, and a clock that stands still or goes back reads
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.recorded import answers, scan_recorded
from .sinks import read_batches, run, state_partitions

RANGE = "source_id bigint, trigger_no bigint, range_start bigint, range_end bigint"
SECOND_NS = 1_000_000_000
ROWS = T.StructType([T.StructField("source_id", T.LongType()), T.StructField("trigger_no", T.LongType()),
                     T.StructField("ts", T.LongType()), T.StructField("value", T.StringType()), T.StructField("fault", T.StringType())])


def next_ranges(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The ranges a source's new triggers read; the state is the last trigger and the last nanosecond read."""
    triggers = pd.concat(list(parts)).sort_values(["trigger_no", "clock_ns"]).drop_duplicates("trigger_no")
    last, end = state.get if state.exists else (-1, int(triggers["start_ns"].iloc[0]) - 1)
    ranges = []
    for number, clock in zip(triggers["trigger_no"].tolist(), triggers["clock_ns"].tolist()):
        now = clock - clock % SECOND_NS
        if number > last:
            if now > end:
                ranges.append((key[0], number, end + 1, now))
            last, end = number, max(end, now)
    state.update((last, end))
    yield pd.DataFrame(ranges, columns=["source_id", "trigger_no", "range_start", "range_end"])


def tail_recorded(spark: SparkSession, triggers: DataFrame, sources: DataFrame, exchanges: DataFrame, folder: str) -> DataFrame:
    """source_id, trigger_no, ts, value, fault: what the triggers of every streaming source read.

    ``triggers`` is a stream of (source_id, trigger_no, clock_ns), delivered in order
    of trigger_no; one delivered again, under a number already seen, reads nothing.
    Of a number that comes twice at once the earlier clock counts. Sources
    with an end are left out. A source stops at its first trigger with a failed
    request, so nothing is skipped unnoticed: that trigger has one row with the
    reason (see ``scan_recorded``) and later ones have none. ``folder`` holds the
    checkpoint and the rows; another run on it adds what is new.
    """
    tailed = sources.where(F.col("end_ns").isNull()).dropDuplicates(["source_id"])
    answered = answers(exchanges)
    # A trigger's few numbers are all that a source's state is worked out from.
    ranges = (triggers.join(tailed.select("source_id", "start_ns"), "source_id").groupBy("source_id")
              .applyInPandasWithState(next_ranges, RANGE, "last bigint, end bigint", "append", GroupStateTimeout.NoTimeout))

    def scan(batch: DataFrame, number: int) -> None:
        # The ranges are written first, so that the state is worked out once a batch.
        path = f"{folder}/ranges/{number}"
        batch.write.mode("overwrite").parquet(path)
        asked = spark.read.schema(RANGE).parquet(path).join(tailed.select("source_id", "query", "slice_ns", "max_entries"), "source_id")
        (scan_recorded(asked, answered, ["source_id", "trigger_no"])
         .write.mode("overwrite").parquet(f"{folder}/rows/batch_id={number}"))

    with state_partitions(spark):
        run(ranges.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(scan))
    rows = read_batches(spark, f"{folder}/rows", ROWS).drop("batch_id")
    failed = rows.where(F.col("fault").isNotNull()).groupBy("source_id").agg(F.min("trigger_no").alias("_failed"))
    return (rows.join(failed, "source_id", "left").where(F.coalesce(F.col("trigger_no") <= F.col("_failed"), F.lit(True)))
            .select(*ROWS.names))
