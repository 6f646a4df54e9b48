"""CI-run jobs: summaries and rankings against reference SQL, learnt and approximate jobs by their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.plans import ci as jobs
from tests.compare import assert_same, duck

SQL_CASES = [
    ("run_log_summary", jobs.run_log_summary, jobs.RUN_LOG_SUMMARY_SQL),
    ("first_error_line_per_run", jobs.first_error_line_per_run, jobs.FIRST_ERROR_LINE_PER_RUN_SQL),
    ("failure_words_log_odds", jobs.failure_words_log_odds, jobs.FAILURE_WORDS_LOG_ODDS_SQL),
    ("runner_failure_rate_daily", jobs.runner_failure_rate_daily, jobs.RUNNER_FAILURE_RATE_DAILY_SQL),
    ("run_terms_tfidf", jobs.run_terms_tfidf, jobs.RUN_TERMS_TFIDF_SQL),
    ("run_duration_percentiles_by_job", jobs.run_duration_percentiles_by_job,
     jobs.RUN_DURATION_PERCENTILES_BY_JOB_SQL),
    ("run_lines_with_outcome", jobs.run_lines_with_outcome, jobs.RUN_LINES_WITH_OUTCOME_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_classifier_beats_bar_on_held_out_runs(spark, sf001):
    scores = jobs.ci_failure_classifier(spark, sf001)
    runs = spark.read.parquet(f"{sf001}/ci_runs.parquet")
    rows = scores.join(runs.where(F.col("outcome").isin("success", "failure")), "run_id").collect()
    assert all(0.0 <= r["p_failure"] <= 1.0 for r in rows)
    assert _auc([(r["p_failure"], r["outcome"] == "failure") for r in rows]) >= 0.70
    expected = (runs.where(F.pmod("run_id", F.lit(5)) == 0)
                .join(spark.read.parquet(f"{sf001}/log_lines.parquet").select("run_id").distinct(), "run_id"))
    assert scores.count() == expected.count()


def test_near_duplicates_against_all_pairs(spark, sf001):
    got = {(r["run_id_a"], r["run_id_b"]): r["jaccard"] for r in jobs.near_duplicate_runs(spark, sf001).collect()}
    sets = jobs._run_word_sets(spark, sf001).groupBy("run_id").agg(F.collect_set("value").alias("s")).collect()
    sets = {r["run_id"]: set(r["s"]) for r in sets}
    ids = sorted(sets)
    truth = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                truth[(a, b)] = j
    assert all(j >= 0.7 for j in got.values())
    for pair, j in got.items():
        a, b = pair
        assert abs(j - len(sets[a] & sets[b]) / len(sets[a] | sets[b])) < 1e-12
    if truth:
        assert sum(1 for p in truth if p in got) >= 0.9 * len(truth)


def test_near_duplicate_recall_on_planted_sets(spark):
    import random

    from loglens.operators.similarity import similar_pairs

    # Made-up word sets: 30 base sets of 40 words, each with two copies that swap a few words.
    rng = random.Random(7)
    rows, truth = [], {}
    vocab = [f"w{i}" for i in range(5000)]
    run_id = 0
    for base in range(30):
        words = rng.sample(vocab, 40)
        ids = []
        for variant in range(3):
            changed = list(words)
            for _ in range(variant * 2):
                changed[rng.randrange(40)] = rng.choice(vocab)
            run_id += 1
            ids.append((run_id, set(changed)))
            rows += [(run_id, w) for w in set(changed)]
        for i, (a, sa) in enumerate(ids):
            for b, sb in ids[i + 1:]:
                j = len(sa & sb) / len(sa | sb)
                if j >= 0.8:
                    truth[(a, b)] = j
    members = spark.createDataFrame(rows, "run_id bigint, value string")
    got = {(r["a"], r["b"]): r["jaccard"] for r in similar_pairs(members, "run_id", "value", 0.7).collect()}
    assert truth and sum(1 for p in truth if p in got) >= 0.9 * len(truth)
    assert all(j >= 0.7 for j in got.values())
    for (a, b), j in truth.items():
        if (a, b) in got:
            assert abs(got[(a, b)] - j) < 1e-12


def test_equal_sets_are_paired_without_candidates(spark):
    from loglens.operators.similarity import equal_sets, similar_pairs

    # Made-up sets: runs 1 to 4 log the same ten words, run 5 one more, run 6 none of them.
    words = [f"w{i}" for i in range(10)]
    rows = [(r, w) for r in range(1, 6) for w in words] + [(5, "extra"), (6, "other")]
    members = spark.createDataFrame(rows, "run_id bigint, value string")
    assert {(r["run_id"], r["rep"]) for r in equal_sets(members, "run_id", "value").collect()} == {
        (1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 6)}
    got = {(r["a"], r["b"]): r["jaccard"] for r in similar_pairs(members, "run_id", "value", 0.7, bands=40, rows=1).collect()}
    assert got == {(a, b): 1.0 if b < 5 else 10 / 11 for a in range(1, 5) for b in range(a + 1, 6)}


def test_unlike_sets_are_ruled_out_before_scoring(spark):
    from loglens.operators.similarity import candidate_pairs, equal_sets, minhash_signatures

    # Made-up sets: all share 30 of 60 words, so any two meet in some band; runs 0 and 1 share 58.
    sets = {r: {f"w{i}" for i in range(30)} | {f"{r}-{i}" for i in range(30)} for r in range(2, 12)}
    sets |= {r: {f"w{i}" for i in range(59)} | {f"own {r}"} for r in range(2)}
    members = spark.createDataFrame([(r, w) for r, s in sets.items() for w in s], "run_id bigint, value string")
    sigs, reps = minhash_signatures(members, "run_id", "value", 40, 1), equal_sets(members, "run_id", "value")
    assert [tuple(r) for r in candidate_pairs(sigs, reps, "run_id", 0.7).collect()] == [(0, 1)]


LAST_GOOD_SQL = """
WITH r AS (SELECT DISTINCT * FROM ci_runs)
SELECT f.run_id, arg_max(g.run_id, (g.finished_ns, g.run_id)) AS baseline_run_id
FROM r f LEFT JOIN r g ON g.outcome = 'success' AND g.job_name IS NOT DISTINCT FROM f.job_name
  AND g.branch IS NOT DISTINCT FROM f.branch AND g.finished_ns <= f.started_ns
WHERE f.outcome = 'failure' GROUP BY f.run_id
"""


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_last_good_runs(spark, request, scale):
    from loglens.operators.regressions import last_good_runs

    folder = request.getfixturevalue(scale)
    assert_same(last_good_runs(spark.read.parquet(f"{folder}/ci_runs.parquet")), duck(folder), LAST_GOOD_SQL)


def test_new_templates_of_failed_runs(spark):
    from loglens.operators.regressions import new_templates

    # Made-up runs: 2 fails after 1 succeeded; 3 fails on a branch without a good run.
    runs = spark.createDataFrame(
        [(1, "build", None, 10, 20, "success"), (2, "build", None, 20, 30, "failure"), (3, "build", "x", 40, 50, "failure")],
        "run_id bigint, job_name string, branch string, started_ns bigint, finished_ns bigint, outcome string")
    lines = spark.createDataFrame(
        [(11, 1, "step 1 done", 1), (21, 1, "step 7 done", 2), (23, 1, "disk full", 2), (22, 1, "disk full", 2),
         (24, 1, "  ", 2), (25, 1, None, 2), (41, 1, "step 2 done", 3)],
        "ts bigint, stream_id bigint, value string, run_id bigint")
    assert sorted(map(tuple, new_templates(runs, lines).collect())) == [
        (2, 1, "disk full", 2, 22), (3, None, "step <*> done", 1, 41)]


def test_templates_of_lines_are_the_mined_ones(spark, odd):
    from loglens.operators.templates import fill_slots, learn_slots, masked_words, mine_templates

    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    words = lines.select("stream_id", masked_words(F.col("value")).alias("words")).where(F.size("words") > 0)
    again = (fill_slots(words, learn_slots(lines)).groupBy("stream_id", F.concat_ws(" ", "words").alias("template"))
             .agg(F.count("*").alias("lines")))
    mined = mine_templates(lines).select("stream_id", "template", "lines")
    assert again.exceptAll(mined).isEmpty() and mined.exceptAll(again).isEmpty()


def test_templates_do_not_depend_on_the_number_of_streams(spark):
    from loglens.operators.templates import mine_templates

    # Made-up lines of thirty users, in one stream and in fifty.
    users = [f"session of {a}{b} opened" for a in "abcde" for b in "uvwxyz"]
    for streams in (1, 50):
        lines = spark.createDataFrame([(i, u) for i in range(streams) for u in users], "stream_id bigint, value string")
        assert {r["template"] for r in mine_templates(lines).collect()} == {"session of <*> opened"}


def test_lines_are_split_once_for_their_template(spark):
    from loglens.operators.templates import _worded

    lines = spark.createDataFrame([("a 1",), (" \t\n",), ("",), (None,), ("\x0bb ",)], "value string")
    words = _worded(lines)
    assert sorted(r["words"] for r in words.collect()) == [["a", "<*>"], ["b"]]
    assert words._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_long_lines_find_their_slots_by_position(spark):
    from loglens.operators.templates import SLOT, _slot_flags, fill_slots, learn_slots, masked_words

    # Made-up lines of one first word and 400 words, of which every second varies.
    lines = spark.createDataFrame([(" ".join(["dump"] + [f"{w}x" if i % 2 else "same" for i in range(399)]),) for w in "abcdefghijkl"], "value string")
    slots = learn_slots(lines)
    filled = fill_slots(lines.select(masked_words(F.col("value")).alias("words")), slots)
    assert {tuple(r["words"]) for r in filled.collect()} == {("dump", *[SLOT if i % 2 else "same" for i in range(399)])}
    assert spark.sql("select array(4, 0, 1) as s").select(_slot_flags(F.col("s"))).first()[0] == [True, True, False, False, True]
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert "array_contains" not in plan


def test_lines_of_one_kind_stay_spread_over_tasks(spark):
    from loglens.operators.templates import fill_slots, learn_slots, masked_words

    # Made-up lines that all have the same length and first word.
    lines = spark.range(0, 4000, 1, 8).selectExpr("concat('session of ', translate(string(id), '0123456789', 'abcdefghij'), ' opened') as value")
    filled = fill_slots(lines.select(masked_words(F.col("value")).alias("words")), learn_slots(lines))
    assert filled.select(F.concat_ws(" ", "words").alias("t"), F.spark_partition_id().alias("task")).distinct().count() == 8
