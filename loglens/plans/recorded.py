"""Jobs that run HTTP log sources on recorded responses, without a server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.recorded import answers, scan_recorded
from ..session import scratch_path
from ..streaming.recorded_tail import tail_recorded
from ..tables import HTTP_TRIGGERS_SCHEMA, read_table, stream_table


def http_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that each source's range scan returns: source_id, ts, value, fault.

    Full slices are halved and asked for again. A scan that fails has one row, with the reason.
    """
    ranges = (read_table(spark, folder, "http_sources").where(F.col("end_ns").isNotNull()).dropDuplicates(["source_id"])
              .select("source_id", "query", F.col("start_ns").alias("range_start"), F.col("end_ns").alias("range_end"), "slice_ns", "max_entries"))
    return scan_recorded(ranges, answers(read_table(spark, folder, "http_exchanges")), ["source_id"])


def http_stream_source(spark: SparkSession, folder: str, state: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Entries that each trigger of every streaming source reads: source_id, trigger_no, ts, value, fault.

    The first trigger reads from the source's start, later ones from where the last ended to the clock.
    A run on the same ``state`` folder resumes there.
    """
    triggers = stream_table(spark, folder, "http_triggers", HTTP_TRIGGERS_SCHEMA, max_files_per_trigger)
    return tail_recorded(spark, triggers, read_table(spark, folder, "http_sources"), read_table(spark, folder, "http_exchanges"),
                         state or scratch_path(spark, "http_stream_source"))
