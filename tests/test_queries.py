"""Source settings, selectors and the entries range queries select."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.functions.settings import selector_matchers, strict_long
from loglens.operators.slicing import plan_slices
from loglens.plans import queries as jobs
from tests.compare import assert_same, duck

SQL_CASES = [
    ("validate_source_settings", jobs.validate_source_settings, jobs.VALIDATE_SOURCE_SETTINGS_SQL),
    ("parse_selector", jobs.parse_selector, jobs.PARSE_SELECTOR_SQL),
    ("read_logs", jobs.read_logs, jobs.READ_LOGS_SQL),
    ("selector_word_count", jobs.selector_word_count, jobs.SELECTOR_WORD_COUNT_SQL),
    ("entries_per_selector_daily", jobs.entries_per_selector_daily, jobs.ENTRIES_PER_SELECTOR_DAILY_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_selector_grammar(spark):
    cases = [
        ('{job="ci"}', [("job", "ci")]),
        ('{ job = "ci" , hostname="a b" }', [("job", "ci"), ("hostname", "a b")]),
        ('{job="ci", job="worker"}', [("job", "ci"), ("job", "worker")]),
        ('{job="CI"}', [("job", "CI")]),
        ("{}", None), ('{job=~"ci|x"}', None), ('{job!="x"}', None), ('job="ci"', None),
        ('{job="ci"', None), ('{job="ci"} |= "error"', None), ('{1job="x"}', None), (None, None),
    ]
    df = spark.createDataFrame([(q,) for q, _ in cases], "q string")
    got = [r["m"] for r in df.select(selector_matchers("q").alias("m")).collect()]
    for (q, want), m in zip(cases, got):
        assert (None if m is None else [(p["name"], p["value"]) for p in m]) == want, q


def test_strict_integers(spark):
    cases = [("123", 123), ("+5", 5), ("-7", -7), (" 1", None), ("1 ", None), ("", None),
             ("1.7e18", None), ("2024-03-02T00:00:00Z", None), ("9223372036854775808", None),
             ("9223372036854775807", 9223372036854775807), ("12\n", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r["v"] for r in df.select(strict_long("t").alias("v")).collect()]
    assert got == [v for _, v in cases]


def test_slices_cover_ranges_and_sum_to_entries(spark, sf001):
    plan = jobs.sliced_range_scan(spark, sf001)
    settings = {r["query_id"]: r for r in jobs.batch_queries(jobs._settings(spark, sf001)).collect()}
    per_query = {r["query_id"]: r["n"] for r in
                 jobs.read_logs(spark, sf001).groupBy("query_id").agg(F.count("*").alias("n")).collect()}
    rows = plan.collect()
    by_query: dict[int, list] = {}
    for r in rows:
        by_query.setdefault(r["query_id"], []).append(r)
    assert set(by_query) == set(settings)
    for qid, slices in by_query.items():
        s = settings[qid]
        assert sum(r["entries"] for r in slices) == per_query.get(qid, 0)
        if slices[0]["slice_start"] is None:
            assert len(slices) == 1
            continue
        slices.sort(key=lambda r: r["slice_start"])
        assert slices[0]["slice_start"] == s["start_ns"] and slices[-1]["slice_end"] == s["end_ns"]
        for x, y in zip(slices, slices[1:]):
            assert y["slice_start"] == x["slice_end"] + 1
        for r in slices:
            assert s["max_entries"] is None or r["entries"] < s["max_entries"]


def test_slices_equal_plain_halving(spark):
    rnd = random.Random(3)
    # Crowded around one time, so that some slices are halved more often than one aggregation settles.
    times = Counter([rnd.randrange(2**40) for _ in range(60)] + [2**39 + rnd.randrange(300) for _ in range(60)])
    settings = [(1, 0, 2**40, None, 5), (2, 0, 2**40, 2**37, 40), (3, 0, 2**40, 2**38, None), (4, 0, 2**40, None, 1), (5, 7, 7, None, 3)]
    counts = [(q, t, n) for q in (1, 2, 3, 4) for t, n in times.items()]

    def cut(a: int, b: int, cap: int | None) -> list[tuple[int, int, int]] | None:
        held = sum(n for t, n in times.items() if a <= t <= b)
        if cap is None or held < cap:
            return [(a, b, held)]
        middle = a + (b - a) // 2
        parts = [] if a == b else [cut(a, middle, cap), cut(middle + 1, b, cap)]
        return None if None in parts or not parts else parts[0] + parts[1]

    want = []
    for query, start, end, width, cap in settings:
        width = width or end - start + 1
        parts = [cut(a, min(a + width - 1, end), cap) for a in range(start, end + 1, width)]
        want += [(query, None, None, 120)] if None in parts else [(query, *s) for part in parts for s in part]
    got = plan_slices(spark.createDataFrame(counts, "query_id long, ts long, n long"), spark.createDataFrame(
        settings, "query_id long, start_ns long, end_ns long, slice_ns long, max_entries int"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
