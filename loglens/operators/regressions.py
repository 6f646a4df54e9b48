"""What is new in the log of a failed run, against the last good run of its job and branch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.times import NS_PER_DAY, bucket_index
from .templates import fill_slots, has_words, learn_slots, masked_words


def last_good_runs(runs: DataFrame) -> DataFrame:
    """run_id, baseline_run_id of every failed run.

    The baseline is the successful run of the same job and branch (null equals
    null) that finished last before the failed run started, ties to the highest
    run_id; null where there is none. Runs are compared within a day, and the
    best of earlier days comes from one row per day, so a busy job and branch
    is spread over many tasks.
    """
    good = F.col("outcome") == "success"
    at = F.when(good, F.col("finished_ns")).otherwise(F.col("started_ns"))
    marks = (runs.where(F.col("outcome").isin("success", "failure")).select(
        "run_id", "job_name", "branch", at.alias("at"), bucket_index(at, NS_PER_DAY).alias("day"),
        F.when(good, F.struct(F.col("finished_ns").alias("at"), "run_id")).alias("good")).distinct()
        .where(F.col("at").isNotNull() | F.col("good").isNull()))
    group = ["job_name", "branch"]
    same_day = F.max("good").over(Window.partitionBy(*group, "day").orderBy("at"))  # equal times included
    days = marks.where(F.col("day").isNotNull()).groupBy(*group, "day").agg(
        F.max("good").alias("best"))
    earlier = days.select(
        F.col("job_name").alias("_job"), F.col("branch").alias("_branch"), F.col("day").alias("_day"),
        F.max("best").over(Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"))
    failed = marks.withColumn("same_day", same_day).where(F.col("good").isNull())
    return (failed.join(earlier, F.col("job_name").eqNullSafe(F.col("_job"))
                        & F.col("branch").eqNullSafe(F.col("_branch")) & (F.col("day") == F.col("_day")), "left")
            .select("run_id", F.coalesce("same_day", "before")["run_id"].alias("baseline_run_id")))


def new_templates(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Templates in a failed run's log that its baseline's log lacks.

    run_id, baseline_run_id, template, lines (the failed run's lines with it)
    and first_ts. Templates are learnt over all of ``lines``; without a baseline
    all templates of the run are new.
    """
    slots = learn_slots(lines)
    pairs = last_good_runs(runs).checkpoint()
    wanted = pairs.select("run_id").union(pairs.select("baseline_run_id")).distinct()
    words = (lines.where(has_words(F.col("value"))).join(wanted, "run_id", "left_semi")
             .select("run_id", "ts", masked_words(F.col("value")).alias("words")))
    # Few lines of one run look the same before their slots are filled, so they are only grouped after it.
    logged = (fill_slots(words, slots).groupBy("run_id", F.concat_ws(" ", "words").alias("template"))
              .agg(F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_ts"))).checkpoint()
    known = logged.select(F.col("run_id").alias("baseline_run_id"), "template")
    return (pairs.join(logged, "run_id").join(known, ["baseline_run_id", "template"], "left_anti")
            .select("run_id", "baseline_run_id", "template", "lines", "first_ts"))
