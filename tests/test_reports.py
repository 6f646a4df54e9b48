"""Reports against reference SQL over whole tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.operators import sketches
from loglens.plans import activity, reports
from tests.compare import assert_same, duck

CASES = [(reports.access_log_report_daily, reports.ACCESS_LOG_REPORT_DAILY_SQL), (reports.flaky_tests, reports.FLAKY_TESTS_SQL),
         (reports.branch_breakages, reports.BRANCH_BREAKAGES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    result = job(spark, folder)
    assert result.count() > 0
    assert_same(result, duck(folder), sql)


def test_failure_reasons_cover_every_failed_run(spark, sf001):
    rows = reports.ci_failure_reasons(spark, sf001).collect()
    runs = spark.read.parquet(f"{sf001}/ci_runs.parquet").where("outcome = 'failure'")
    assert sum(r["failed_runs"] for r in rows) == runs.count() and sum(r["share"] for r in rows) == pytest.approx(1)
    silent = duck(sf001).execute("""SELECT count(*) FROM ci_runs r WHERE outcome = 'failure' AND NOT EXISTS (
        SELECT 1 FROM log_lines l WHERE l.run_id = r.run_id AND contains(lower(l.value), 'error'))""").fetchone()[0]
    assert [r["failed_runs"] for r in rows if r["reason"] is None] == ([silent] if silent else [])
    assert len({r["reason"] for r in rows}) == len(rows) < runs.count()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_frequent_words_within_their_bounds(spark, request, scale):
    folder = request.getfixturevalue(scale)
    exact = {(day, value): (n, tokens) for day, value, n, tokens in duck(folder).execute(activity.FREQUENT_WORDS_TRAILING_WEEK_SQL).fetchall()}
    got = {(r["day"], r["value"]): r for r in activity.frequent_words_trailing_week(spark, folder).collect()}
    assert {k for k, (n, tokens) in exact.items() if n >= 0.001 * tokens} <= set(got)
    for key, r in got.items():
        n, tokens = exact[key]
        assert r["tokens"] == tokens and n >= 0.0009 * tokens and abs(r["count"] - n) <= 0.0001 * tokens


def test_sketches_of_a_large_vocabulary_stay_small_and_close(spark):
    # A word a thousandth of the time among words that never come again.
    day = 86_400_000_000_000
    lines = spark.range(0, 600_000, 1, 8).select((F.col("id") % 3 * day).alias("ts"), F.when(F.col("id") % 500 < 3, "often").otherwise(
        F.concat(F.lit("w"), F.col("id").cast("string"))).alias("value"))
    summaries = sketches.daily_word_summaries(lines).checkpoint()
    assert summaries.select(F.max(F.length("words.sketch"))).first()[0] < 2_000_000
    got = sketches.trailing_frequent_words(summaries).orderBy("day").collect()
    assert [(r["value"], r["tokens"]) for r in got] == [("often", 200_000), ("often", 400_000), ("often", 600_000)]
    assert all(0 <= r["count"] - 0.006 * r["tokens"] <= 0.0001 * r["tokens"] + 1 for r in got)


def test_percentiles_of_one_dominant_group(spark):
    rows = spark.range(30_001).select(F.when(F.col("id") % 100 > 0, "busy").otherwise("quiet").alias("g"), (F.col("id") * 7919 % 10_007 / 8).alias("v"))
    counts = rows.groupBy("g", "v").agg(F.count("*").alias("n"))
    got = sketches.discrete_percentiles(counts, ["g"], "v", "n", [1, 50, 95, 100], F.floor("v"))
    want = rows.groupBy("g").agg(*[F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY v)").alias(f"p{p}") for p in (1, 50, 95, 100)])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
