"""Forecasts of hourly volumes from the weekly rhythm of the past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import NS_PER_HOUR, bucket_index, bucket_start, int_div

HOURS, NS_PER_WEEK = 168, 168 * NS_PER_HOUR


def next_week(rows: DataFrame, key: str, start_ns: int, weeks: int = 4) -> DataFrame:
    """(key, hour, forecast): expected rows of every key in each hour of the week from ``start_ns``.

    A weekday's share of the volume times an hour's share, taken from the last ``weeks``
    weeks, or from as many as the key has: single hours are too noisy to be
    repeated, weekdays and hours of the day are not. Only rows before ``start_ns`` count;
    a key that was silent for all these weeks is expected to stay silent.
    """
    past = rows.where(F.col("ts") < start_ns)
    back = int_div(F.lit(start_ns - 1) - F.col("ts"), NS_PER_WEEK)
    slot = F.pmod(bucket_index(F.col("ts") - F.lit(start_ns), NS_PER_HOUR), F.lit(HOURS)).cast("int")
    counts = past.groupBy(key, slot.alias("slot")).agg(F.count_if(back < weeks).alias("n"), F.max(back).alias("back"))
    # At most 168 counts for a key, however much it logged.
    by_key = counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("n"),
                                     F.least(F.max("back") + 1, F.lit(weeks)).alias("weeks"))
    hours = (by_key.select(key, "n", "weeks", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("slot"))
             .withColumn("n", F.coalesce(F.try_element_at("n", F.col("slot")), F.lit(0))))

    def total(*parts: Column) -> Column:
        return F.sum("n").over(Window.partitionBy(key, *parts))

    day, hour = F.floor(F.col("slot") / 24), F.col("slot") % 24
    expected = total(day).cast("double") * total(hour) / (total() * F.col("weeks"))
    return hours.select(key, bucket_start(F.lit(start_ns) + F.col("slot") * F.lit(NS_PER_HOUR), NS_PER_HOUR).alias("hour"),
                        F.when(total() > 0, expected).otherwise(0.0).alias("forecast"))
