"""Per-stream sequences, structured lines and sketches."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from loglens.operators import parsing
from loglens.plans import activity as jobs
from tests.compare import assert_same, duck

SQL_CASES = [
    ("session_activity_per_stream", jobs.session_activity_per_stream, jobs.SESSION_ACTIVITY_PER_STREAM_SQL),
    ("stream_silence_gaps", jobs.stream_silence_gaps, jobs.STREAM_SILENCE_GAPS_SQL),
    ("out_of_order_entries", jobs.out_of_order_entries, jobs.OUT_OF_ORDER_ENTRIES_SQL),
    ("volume_anomalies", jobs.volume_anomalies, jobs.VOLUME_ANOMALIES_SQL),
    ("sliding_error_rate_per_host", jobs.sliding_error_rate_per_host, jobs.SLIDING_ERROR_RATE_PER_HOST_SQL),
    ("parse_logfmt_fields", jobs.parse_logfmt_fields, jobs.PARSE_LOGFMT_FIELDS_SQL),
    ("parse_json_lines", jobs.parse_json_lines, jobs.PARSE_JSON_LINES_SQL),
    ("level_counts_daily", jobs.level_counts_daily, jobs.LEVEL_COUNTS_DAILY_SQL),
    ("heavy_hitter_words_per_stream", jobs.heavy_hitter_words_per_stream, jobs.HEAVY_HITTER_WORDS_PER_STREAM_SQL),
    ("distinct_words_per_host_day_approx", jobs.distinct_words_per_host_day_approx,
     jobs.DISTINCT_WORDS_PER_HOST_DAY_APPROX_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, name, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_sessions_split_hot_stream_across_buckets(spark):
    # Made-up times: one stream active across several hour buckets, with one long silence.
    hour = 3_600_000_000_000
    minute = 60_000_000_000
    ts = [0, minute, 2 * minute, hour - minute, hour + minute, 3 * hour, 3 * hour + minute]
    df = spark.createDataFrame([(7, t) for t in ts] + [(7, 0)], "stream_id bigint, ts bigint")
    from loglens.operators.sequences import sessions

    got = sorted(tuple(r) for r in sessions(df, 5 * minute).collect())
    assert got == [(7, 0, 2 * minute, 4), (7, hour - minute, hour + minute, 2), (7, 3 * hour, 3 * hour + minute, 2)]


def test_logfmt_edge_cases(spark):
    cases = [
        ('level=info msg="a b" n=1', [("level", "info"), ("msg", "a b"), ("n", "1")]),
        ('level=warn  x=1 broken tail=2', [("level", "warn"), ("x", "1")]),
        ('level="x"y z=1', [("level", '"x"y'), ("z", "1")]),
        ("level=", [("level", "")]),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "value string")
    got = [[(f["field"], f["field_value"]) for f in r["f"]]
           for r in df.select(parsing.logfmt_fields(F.col("value")).alias("f")).collect()]
    assert got == [want for _, want in cases]


def _exact_quantile(values, q):
    values = sorted(values)
    import math
    return values[max(0, math.ceil(q * len(values)) - 1)]


def test_lateness_percentiles_are_within_rank_tolerance(spark, sf001):
    rows = {r["stream_id"]: r for r in jobs.lateness_percentiles_per_stream(spark, sf001).collect()}
    con = duckdb.connect()
    delays = con.execute(
        f"SELECT stream_id, list(received_ns - ts) FROM read_parquet('{sf001}/log_lines.parquet') GROUP BY 1").fetchall()
    for sid, ds in delays:
        r = rows[sid]
        assert r["rows"] == len(ds)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = _exact_quantile(ds, q)
            rank = lambda v: sum(1 for d in ds if d <= v)
            assert r[col] in ds
            assert abs(rank(r[col]) - rank(exact)) <= 0.01 * len(ds) + 1


def test_distinct_words_within_five_percent(spark, sf001):
    got = jobs.distinct_words_per_host_day_approx(spark, sf001)
    from loglens.operators import words
    from loglens.operators.labels import label_value
    from loglens.functions.times import ns_to_date
    from loglens.tables import read_table

    lines = label_value(read_table(spark, sf001, "log_lines"), read_table(spark, sf001, "log_streams"),
                        "hostname", "host")
    exact = (words.words(lines.select("host", ns_to_date("ts").alias("day"), "value"), keep=("host", "day"))
             .groupBy("host", "day").agg(F.countDistinct("value").alias("n")))
    joined = got.join(exact, [got.host.eqNullSafe(exact.host), got.day == exact.day]).collect()
    assert len(joined) == exact.count() == got.count()
    for r in joined:
        assert abs(r["distinct_words"] - r["n"]) <= 0.05 * r["n"]


def test_sample_sizes_and_membership(spark, odd):
    sample = jobs.sample_lines_per_stream(spark, odd)
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    sizes = {r["stream_id"]: r["c"] for r in lines.groupBy("stream_id").agg(F.count("*").alias("c")).collect()}
    got = {r["stream_id"]: r["c"] for r in sample.groupBy("stream_id").agg(F.count("*").alias("c")).collect()}
    assert got == {k: min(100, v) for k, v in sizes.items()}
    counts_all = lines.groupBy(*lines.columns).agg(F.count("*").alias("n"))
    counts_s = sample.groupBy(*lines.columns).agg(F.count("*").alias("m"))
    over = counts_s.join(counts_all, [counts_s[c].eqNullSafe(counts_all[c]) for c in lines.columns], "left") \
        .where(F.col("n").isNull() | (F.col("m") > F.col("n")))
    assert over.count() == 0


def test_template_mining_groups_variable_words(spark):
    from loglens.operators.templates import mine_templates

    # Made-up lines: one shape with a varying user name, one with numbers, one constant line.
    names = ["ann", "bob", "cyd", "dee", "eve", "fay", "gus", "hal", "ivy", "jon"]
    rows = [(1, f"login ok for {n} from web") for n in names]
    rows += [(1, f"request {i} took {i * 3}ms") for i in range(20)]
    rows += [(2, "disk full"), (2, "disk full"), (2, None), (2, "   ")]
    got = {(r["template"], r["stream_id"]): r["lines"]
           for r in mine_templates(spark.createDataFrame(rows, "stream_id bigint, value string")).collect()}
    assert got == {("login ok for <*> from web", 1): 10, ("request <*> took <*>", 1): 20, ("disk full", 2): 2}
    lines = spark.createDataFrame(rows, "stream_id bigint, value string")
    assert sum(got.values()) == lines.where("trim(value) <> ''").count()


def test_template_passes_end_when_nothing_varies(spark):
    from loglens.operators.templates import learn_slots

    # Made-up lines: the first pass finds the user's place, the second finds nothing.
    lines = spark.createDataFrame([(f"session of {a}{b} opened",) for a in "abcde" for b in "uvwxyz"], "value string")
    found = learn_slots(lines, passes=5)
    assert [[r["slots"] for r in slots.collect()] for slots in found] == [[[2]]]


def test_sliding_windows_across_a_gap(spark, tmp_path):
    from loglens.plans.activity import sliding_error_rate_per_host

    # Made-up entries of two streams, one without labels, in minutes 100, 103 and 120.
    minute = 60 * 10**9
    rows = [(100 * minute, 1, "Error a"), (100 * minute + 5, 1, "b"), (103 * minute, 1, "c"), (120 * minute, 1, None), (100 * minute, 2, "error")]
    spark.createDataFrame(rows, "ts bigint, stream_id bigint, value string").write.parquet(f"{tmp_path}/log_lines.parquet")
    spark.createDataFrame([(1, {"hostname": "h"})], "stream_id bigint, labels map<string,string>").write.parquet(f"{tmp_path}/log_streams.parquet")
    want: dict[tuple, list[int]] = {}
    for ts, stream, value in rows:
        for k in range(ts // minute - 9, ts // minute + 1):
            counts = want.setdefault(("h" if stream == 1 else None, k), [0, 0])
            counts[0] += 1
            counts[1] += "error" in (value or "").lower()
    table = sliding_error_rate_per_host(spark, str(tmp_path))
    got = table.selectExpr("host", "unix_seconds(window_start) div 60", "lines", "error_lines").collect()
    assert {(r[0], r[1]): [r[2], r[3]] for r in got} == want and len(got) == len(want)
    # Windows follow from running sums, not from a second aggregation of ten rows a minute.
    assert table._jdf.queryExecution().optimizedPlan().toString().count("Aggregate ") == 1


def test_distinct_words_keep_no_text(spark):
    from loglens.operators.sketches import distinct_words

    rows = spark.createDataFrame([("h", "a b a"), ("h", "b c"), ("g", "")], "host string, value string")
    counts = distinct_words(rows, ("host",))
    assert {tuple(r) for r in counts.collect()} == {("h", 3), ("g", 1)}
    grouped = [line for line in counts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert len(grouped) == 2 and not any("value#" in line.split("], [")[0] for line in grouped)
