"""Jobs joining CI runs (``ci_runs``) with the log lines they produced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import contains_error
from ..functions.times import NS_PER_SECOND, bucket_index, ns_to_date
from ..operators import classify, regressions, similarity, words
from ..operators.sketches import discrete_percentiles
from ..tables import read_table
from . import _sql


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ci_runs")


def _run_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines").where(F.col("run_id").isNotNull())


def run_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per CI run: lines, error lines, first and last entry time, with its outcome."""
    per_run = _run_lines(spark, folder).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(contains_error("value"), 1)).alias("error_lines"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return (_runs(spark, folder).select("run_id", "job_name", "outcome").join(per_run, "run_id", "left")
            .fillna(0, ["lines", "error_lines"])
            .select("run_id", "job_name", "outcome", "lines", "error_lines", "first_ts", "last_ts"))


def first_error_line_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest error line of each CI run (ties by arrival, then text)."""
    errors = _run_lines(spark, folder).where(contains_error("value"))
    first = errors.groupBy("run_id").agg(F.min(F.struct("ts", "received_ns", "value")).alias("f"))
    runs = _runs(spark, folder).select("run_id", "outcome")
    return first.join(runs, "run_id").select("run_id", "outcome", F.col("f.ts").alias("ts"),
                                             F.col("f.value").alias("value"))


def _decided_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _runs(spark, folder).where(F.col("outcome").isin("failure", "success")).select("run_id", "outcome")


def _run_word_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty words of each run's lines: run_id, value."""
    return (words.words(_run_lines(spark, folder).select("run_id", "value"), keep=("run_id",))
            .where(F.col("value") != "").distinct())


def failure_words_log_odds(spark: SparkSession, folder: str, min_runs: int = 20) -> DataFrame:
    """Smoothed log-odds of a word appearing in failed versus successful runs."""
    decided = _decided_runs(spark, folder)
    totals = decided.agg(F.count(F.when(F.col("outcome") == "failure", 1)).alias("F"),
                         F.count(F.when(F.col("outcome") == "success", 1)).alias("S"))
    present = _run_word_sets(spark, folder).join(decided, "run_id")
    per_word = present.groupBy("value").agg(
        F.count(F.when(F.col("outcome") == "failure", 1)).alias("failed_runs"),
        F.count(F.when(F.col("outcome") == "success", 1)).alias("success_runs"))
    f, s = F.col("failed_runs"), F.col("success_runs")
    odds = (F.log((f + 1) / (F.col("F") - f + 1)) - F.log((s + 1) / (F.col("S") - s + 1)))
    return (per_word.where(f + s >= min_runs).crossJoin(F.broadcast(totals))
            .select("value", "failed_runs", "success_runs", odds.alias("log_odds")))


def runner_failure_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """CI failure rate per runner host and UTC day."""
    runs = _runs(spark, folder)
    return (runs.groupBy("hostname", ns_to_date("started_ns").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count(F.when(F.col("outcome") == "failure", 1)).alias("failures"),
                 F.count(F.when(F.col("outcome").isin("success", "failure"), 1)).alias("decided"))
            .withColumn("failure_rate", F.when(F.col("decided") > 0, F.col("failures") / F.col("decided"))))


def run_terms_tfidf(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most distinctive words of each CI run's log by tf-idf."""
    runs = _runs(spark, folder).select("run_id")
    toks = words.words(_run_lines(spark, folder).select("run_id", "value"), keep=("run_id",)) \
        .where(F.col("value") != "").join(runs, "run_id", "left_semi")
    tf = toks.groupBy("run_id", "value").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("value").agg(F.count(F.lit(1)).alias("df"))
    n_docs = tf.select("run_id").distinct().agg(F.count(F.lit(1)).alias("N"))
    scored = (tf.join(df, "value").crossJoin(F.broadcast(n_docs))
              .select("run_id", "value", (F.col("tf") * F.log(F.col("N") / F.col("df"))).alias("tfidf")))
    ranked = words.top_k(scored, "run_id", k, [F.col("tfidf").desc(), F.col("value").asc()],
                         salt_of=F.col("value"))
    return ranked.select("run_id", "rank", "value", "tfidf")


def run_duration_percentiles_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile duration of finished runs per job (exact, discrete)."""
    runs = (_runs(spark, folder).where(F.col("finished_ns").isNotNull())
            .groupBy("job_name", (F.col("finished_ns") - F.col("started_ns")).alias("d")).agg(F.count("*").alias("n")))
    found = discrete_percentiles(runs, ["job_name"], "d", "n", [50, 90], bucket_index("d", NS_PER_SECOND))
    return runs.groupBy("job_name").agg(F.sum("n").alias("runs")).join(found, "job_name")


def run_lines_with_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Each CI log line with its run's job, branch and outcome."""
    runs = _runs(spark, folder).select("run_id", "job_name", "branch", "outcome")
    return (_run_lines(spark, folder).select("ts", "stream_id", "value", "run_id")
            .join(runs, "run_id", "left")
            .select("ts", "stream_id", "value", "run_id", "job_name", "branch", "outcome"))


def ci_failure_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of failure for held-out runs (run_id mod 5 = 0), learnt from log words.

    Training runs are decided runs with run_id mod 5 != 0; features are the
    run's words and its job name, never the outcome of a scored run.
    """
    runs = _runs(spark, folder)
    toks = words.words(_run_lines(spark, folder).select("run_id", "value"), keep=("run_id",)) \
        .where(F.col("value") != "")
    tags = runs.select("run_id", F.concat(F.lit("job="), F.col("job_name")).alias("value"))
    per_run = _run_lines(spark, folder).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(contains_error("value"), 1)).alias("errors"),
        F.count(F.when(F.col("value").contains("FAILED"), 1)).alias("failed"))
    numeric = per_run.select("run_id", F.explode(F.array(
        F.struct(F.lit("errors").alias("name"), F.log1p("errors").alias("w")),
        F.struct(F.lit("failed").alias("name"), F.log1p("failed").alias("w")),
        F.struct(F.lit("lines").alias("name"), F.log1p("lines").alias("w")),
        F.struct(F.lit("error_share").alias("name"), (F.col("errors") / F.col("lines")).alias("w")),
    )).alias("f")).select("run_id", "f.name", "f.w")
    feats = classify.run_features(toks, tags, numeric)
    held_out = F.pmod(F.col("run_id"), F.lit(5)) == 0
    train = (feats.join(runs.where(F.col("outcome").isin("success", "failure") & ~held_out)
                        .select("run_id", (F.col("outcome") == "failure").cast("double").alias("label")), "run_id"))
    has_lines = _run_lines(spark, folder).select("run_id").distinct()
    score = feats.join(runs.where(held_out).select("run_id"), "run_id").join(has_lines, "run_id", "left_semi")
    return classify.fit_and_score(train, score)


def near_duplicate_runs(spark: SparkSession, folder: str, min_jaccard: float = 0.7) -> DataFrame:
    """Pairs of CI runs whose word sets are nearly the same, with exact Jaccard."""
    runs = _runs(spark, folder).select("run_id")
    sets = _run_word_sets(spark, folder).join(runs, "run_id", "left_semi")
    pairs = similarity.similar_pairs(sets, "run_id", "value", min_jaccard)
    return pairs.select(F.col("a").alias("run_id_a"), F.col("b").alias("run_id_b"), "jaccard")


def failed_run_new_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of line in each failed run's log that the last good run of its job and branch lacks."""
    return regressions.new_templates(_runs(spark, folder), read_table(spark, folder, "log_lines"))


_ERR = "coalesce(contains(lower(value), 'error'), false)"

RUN_LOG_SUMMARY_SQL = f"""
SELECT r.run_id, r.job_name, r.outcome, count(l.run_id) AS lines,
       count(l.run_id) FILTER (WHERE {_ERR}) AS error_lines, min(l.ts) AS first_ts, max(l.ts) AS last_ts
FROM ci_runs r LEFT JOIN log_lines l ON l.run_id = r.run_id
GROUP BY 1, 2, 3
"""

FIRST_ERROR_LINE_PER_RUN_SQL = f"""
SELECT r.run_id, r.outcome, arg_min(l.ts, (l.ts, l.received_ns, l.value)) AS ts,
       arg_min(l.value, (l.ts, l.received_ns, l.value)) AS value
FROM ci_runs r JOIN log_lines l ON l.run_id = r.run_id
WHERE {_ERR}
GROUP BY 1, 2
"""

_RUN_WORDS = f"""
rw AS (SELECT DISTINCT run_id, value FROM (SELECT run_id, unnest({_sql.tokens()}) AS value
       FROM log_lines WHERE run_id IS NOT NULL) WHERE value <> '')"""

FAILURE_WORDS_LOG_ODDS_SQL = f"""
WITH {_RUN_WORDS.strip()},
d AS (SELECT run_id, outcome FROM ci_runs WHERE outcome IN ('failure', 'success')),
t AS (SELECT count(*) FILTER (WHERE outcome = 'failure') AS n_fail, count(*) FILTER (WHERE outcome = 'success') AS n_ok
      FROM d),
w AS (SELECT value, count(*) FILTER (WHERE outcome = 'failure') AS f, count(*) FILTER (WHERE outcome = 'success') AS s
      FROM rw JOIN d ON rw.run_id = d.run_id GROUP BY value)
SELECT value, f AS failed_runs, s AS success_runs,
       ln((f + 1)::DOUBLE / (t.n_fail - f + 1)) - ln((s + 1)::DOUBLE / (t.n_ok - s + 1)) AS log_odds
FROM w, t WHERE f + s >= 20
"""

RUNNER_FAILURE_RATE_DAILY_SQL = f"""
SELECT hostname, {_sql.ns_day('started_ns')} AS day, count(*) AS runs,
       count(*) FILTER (WHERE outcome = 'failure') AS failures,
       count(*) FILTER (WHERE outcome IN ('success', 'failure')) AS decided,
       CASE WHEN count(*) FILTER (WHERE outcome IN ('success', 'failure')) > 0
            THEN (count(*) FILTER (WHERE outcome = 'failure'))::DOUBLE
                 / count(*) FILTER (WHERE outcome IN ('success', 'failure')) END AS failure_rate
FROM ci_runs GROUP BY 1, 2
"""

RUN_TERMS_TFIDF_SQL = f"""
WITH toks AS (SELECT run_id, value FROM (SELECT run_id, unnest({_sql.tokens()}) AS value FROM log_lines
              WHERE run_id IN (SELECT run_id FROM ci_runs)) WHERE value <> ''),
tf AS (SELECT run_id, value, count(*) AS tf FROM toks GROUP BY 1, 2),
df AS (SELECT value, count(*) AS df FROM tf GROUP BY 1),
n AS (SELECT count(DISTINCT run_id) AS n FROM tf),
s AS (SELECT tf.run_id, tf.value, tf.tf * ln(n.n::DOUBLE / df.df) AS tfidf FROM tf JOIN df USING (value), n)
SELECT run_id, CAST(rank AS INTEGER) AS rank, value, tfidf FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY tfidf DESC, value) AS rank FROM s)
WHERE rank <= 5
"""

RUN_DURATION_PERCENTILES_BY_JOB_SQL = """
SELECT job_name, count(*) AS runs,
       quantile_disc(finished_ns - started_ns, 0.5) AS p50, quantile_disc(finished_ns - started_ns, 0.9) AS p90
FROM ci_runs WHERE finished_ns IS NOT NULL GROUP BY 1
"""

RUN_LINES_WITH_OUTCOME_SQL = """
SELECT l.ts, l.stream_id, l.value, l.run_id, r.job_name, r.branch, r.outcome
FROM log_lines l LEFT JOIN ci_runs r ON l.run_id = r.run_id
WHERE l.run_id IS NOT NULL
"""
