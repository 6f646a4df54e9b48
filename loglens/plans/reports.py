"""Reports read off the text of log lines: access logs and test results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import NS_PER_DAY, bucket_index, ns_to_date
from ..operators.sketches import discrete_percentiles
from ..operators.templates import fill_slots, learn_slots, masked_words
from ..tables import read_table
from .ci import first_error_line_per_run

# client - - "method path HTTP/version" status bytes seconds
ACCESS_LINE = (r'^[^ "]+ - - "([^ "]+) ([^ "]+) HTTP/[^ "]+" ([0-9]{3}) ([0-9]{1,12}) ([0-9]{1,9}\.[0-9]{1,9})\z')
TEST_LINE = r"^(test_[^ ]*) \.\.\. (ok|FAILED|skipped)\z"


def access_log_report_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, errors, bytes and 95th percentile response time per day, method and endpoint.

    Path parts of digits only become ``:id``. Requests are first counted per
    response time. The exact percentile is looked up in two steps, by millisecond
    and then within one, so no task puts a busy endpoint's requests in order.
    """
    lines = read_table(spark, folder, "log_lines").select("ts", "value").where(F.col("value").rlike(ACCESS_LINE))
    part = lambda i: F.regexp_extract("value", ACCESS_LINE, i)
    group = ["day", "method", "endpoint"]
    requests = lines.select(ns_to_date("ts").alias("day"), part(1).alias("method"),
                            F.regexp_replace(part(2), "(?<![^/])[0-9]+(?![^/])", ":id").alias("endpoint"),
                            part(3).cast("int").alias("status"), part(4).cast("long").alias("bytes"),
                            part(5).cast("double").alias("seconds"))
    by_time = requests.groupBy(*group, "seconds").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"), F.sum("bytes").alias("bytes"))
    by_time = by_time.checkpoint()
    sums = by_time.groupBy(*group).agg(*[F.sum(c).alias(c) for c in ("requests", "client_errors", "server_errors", "bytes")])
    p95 = discrete_percentiles(by_time, group, "seconds", "requests", [95], F.floor(F.col("seconds") * 1000))
    return sums.join(p95, group).withColumnRenamed("p95", "p95_seconds")


ACCESS_LOG_REPORT_DAILY_SQL = r"""
WITH a AS (
  SELECT ts, regexp_extract(value, '^[^ "]+ - - "([^ "]+) ([^ "]+) HTTP/[^ "]+" ([0-9]{3}) ([0-9]{1,12}) ([0-9]{1,9}\.[0-9]{1,9})$',
                            ['method', 'path', 'status', 'bytes', 'seconds']) AS p
  FROM log_lines
  WHERE regexp_full_match(value, '[^ "]+ - - "[^ "]+ [^ "]+ HTTP/[^ "]+" [0-9]{3} [0-9]{1,12} [0-9]{1,9}\.[0-9]{1,9}')
), r AS (
  SELECT CAST(make_timestamp(ts // 1000) AS DATE) AS day, p.method AS method,
         array_to_string(list_transform(string_split(p.path, '/'), lambda x:
           CASE WHEN regexp_full_match(x, '[0-9]+') THEN ':id' ELSE x END), '/') AS endpoint,
         CAST(p.status AS INTEGER) AS status, CAST(p.bytes AS BIGINT) AS bytes, CAST(p.seconds AS DOUBLE) AS seconds
  FROM a
)
SELECT day, method, endpoint, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors, CAST(sum(bytes) AS BIGINT) AS bytes,
       list_sort(list(seconds))[CAST((95 * count(*) + 99) // 100 AS INTEGER)] AS p95_seconds
FROM r GROUP BY 1, 2, 3
"""


def flaky_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Tests with passed and failed runs on one branch, and how often neighbouring runs differ.

    A run failed a test if any of its lines says so, else it passed if any line
    says ok. Runs are ordered by start, then id.
    """
    lines = read_table(spark, folder, "log_lines").select("run_id", "value") \
        .where(F.col("run_id").isNotNull() & F.col("value").rlike(TEST_LINE))
    verdict = F.regexp_extract("value", TEST_LINE, 2)
    results = (lines.groupBy(F.regexp_extract("value", TEST_LINE, 1).alias("test"), "run_id")
               .agg(F.max(F.when(verdict == "FAILED", 2).when(verdict == "ok", 1)).alias("result"))
               .where(F.col("result").isNotNull()).withColumn("failed", F.col("result") == 2))
    runs = read_table(spark, folder, "ci_runs").select("run_id", "branch", "started_ns")
    order = Window.partitionBy("test", "branch").orderBy("started_ns", "run_id")
    return (results.join(runs, "run_id")
            .withColumn("flip", F.col("failed") != F.lag("failed").over(order))
            .groupBy("test", "branch")
            .agg(F.count_if(~F.col("failed")).alias("passed_runs"), F.count_if("failed").alias("failed_runs"),
                 F.count_if("flip").alias("flips"),
                 F.max(F.when(F.col("failed"), F.struct("started_ns", "run_id")))["run_id"].alias("last_failed_run"))
            .where((F.col("passed_runs") > 0) & (F.col("failed_runs") > 0)))


FLAKY_TESTS_SQL = r"""
WITH t AS (
  SELECT run_id, regexp_extract(value, '^(test_[^ ]*) ', 1) AS test, bool_or(value LIKE '% FAILED') AS failed,
         bool_or(value LIKE '% ok') AS passed
  FROM log_lines WHERE regexp_full_match(value, 'test_[^ ]* \.\.\. (ok|FAILED|skipped)') GROUP BY 1, 2
), o AS (
  SELECT test, branch, run_id, started_ns, failed,
         lag(failed) OVER (PARTITION BY test, branch ORDER BY started_ns, run_id) AS before
  FROM t JOIN ci_runs USING (run_id) WHERE failed OR passed
)
SELECT test, branch, count(*) FILTER (WHERE NOT failed) AS passed_runs, count(*) FILTER (WHERE failed) AS failed_runs,
       count(*) FILTER (WHERE failed <> before) AS flips,
       arg_max(run_id, (started_ns, run_id)) FILTER (WHERE failed) AS last_failed_run
FROM o GROUP BY 1, 2 HAVING bool_or(failed) AND bool_or(NOT failed)
"""


def branch_breakages(spark: SparkSession, folder: str) -> DataFrame:
    """When each CI job broke on a branch, with which commit, for how long, and which run showed it fixed.

    A breakage is a series of failed runs with no successful one between them, in
    order of start, then id. Failures belong together if the same success follows
    them. It is looked for within a day first and then among the first successes of
    later days, so a busy branch is spread over many tasks.
    """
    place = F.struct("started_ns", "run_id")
    branch = ["job_name", "branch"]
    runs = (read_table(spark, folder, "ci_runs").where(F.col("outcome").isin("success", "failure"))
            .select(*branch, "started_ns", "run_id", "commit_sha", bucket_index("started_ns", NS_PER_DAY).alias("day"),
                    F.when(F.col("outcome") == "success", place).alias("good")))
    same_day = F.min("good").over(Window.partitionBy(*branch, "day").orderBy(F.desc("started_ns"), F.desc("run_id")))
    later = Window.partitionBy(*branch).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (runs.groupBy(*branch, "day").agg(F.min("good").alias("first"))
            .select(F.col("job_name").alias("_job"), F.col("branch").alias("_branch"), F.col("day").alias("_day"),
                    F.min("first").over(later).alias("later")))
    failed = (runs.withColumn("same_day", same_day).where(F.col("good").isNull())
              .join(days, F.col("job_name").eqNullSafe(F.col("_job")) & F.col("branch").eqNullSafe(F.col("_branch"))
                    & (F.col("day") == F.col("_day")))
              .withColumn("fixed", F.coalesce("same_day", "later")))
    return (failed.groupBy(*branch, "fixed").agg(F.min(F.struct("started_ns", "run_id", "commit_sha")).alias("first"), F.count("*").alias("failed_runs"))
            .select(*branch, F.col("first.run_id").alias("first_failed_run"), F.col("first.commit_sha").alias("first_failed_commit"),
                    F.col("first.started_ns").alias("broken_since"), "failed_runs", F.col("fixed.run_id").alias("fixed_by_run"),
                    (F.col("fixed.started_ns") - F.col("first.started_ns")).alias("broken_ns")))


BRANCH_BREAKAGES_SQL = """
WITH r AS (
  SELECT *, count(*) FILTER (WHERE outcome = 'success') OVER (
           PARTITION BY job_name, branch ORDER BY started_ns, run_id ROWS UNBOUNDED PRECEDING) AS fixes
  FROM ci_runs WHERE outcome IN ('success', 'failure')
), b AS (
  SELECT job_name, branch, fixes, arg_min(run_id, (started_ns, run_id)) AS first_failed_run,
         arg_min(commit_sha, (started_ns, run_id)) AS first_failed_commit, min(started_ns) AS broken_since, count(*) AS failed_runs
  FROM r WHERE outcome = 'failure' GROUP BY 1, 2, 3
)
SELECT b.job_name, b.branch, first_failed_run, first_failed_commit, broken_since, failed_runs,
       r.run_id AS fixed_by_run, r.started_ns - broken_since AS broken_ns
FROM b LEFT JOIN r ON r.outcome = 'success' AND r.job_name = b.job_name AND r.branch IS NOT DISTINCT FROM b.branch
                  AND r.fixes = b.fixes + 1
"""


def ci_failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Which kinds of first error line stand behind the failed runs, how many runs each breaks, and since when.

    A kind is the template of the line, mined over all log lines; runs without an error line have none.
    """
    slots = learn_slots(read_table(spark, folder, "log_lines"))
    lines = first_error_line_per_run(spark, folder).where("outcome = 'failure'").select("run_id", masked_words(F.col("value")).alias("words"))
    reasons = fill_slots(lines, slots).select("run_id", F.concat_ws(" ", "words").alias("reason")).distinct()
    failed = read_table(spark, folder, "ci_runs").where("outcome = 'failure'").join(reasons, "run_id", "left")
    groups = failed.groupBy("reason").agg(
        F.count("*").alias("failed_runs"), F.count_distinct("job_name").alias("jobs"), F.count_distinct("branch").alias("branches"),
        F.min("started_ns").alias("first_failed_ns"), F.max("started_ns").alias("last_failed_ns"),
        F.max(F.struct("started_ns", "run_id"))["run_id"].alias("last_run_id")).checkpoint()
    total = groups.agg(F.sum("failed_runs").alias("total"))
    return groups.crossJoin(total).select("reason", "failed_runs", (F.col("failed_runs") / F.col("total")).alias("share"), "jobs", "branches",
                                          "first_failed_ns", "last_failed_ns", "last_run_id")
