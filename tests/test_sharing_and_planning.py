"""Pseudonymised copies of the log store and volume forecasts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from loglens.operators.pseudonyms import pseudonymise_addresses
from loglens.plans import logs as jobs
from tests.compare import assert_same, duck


def _addresses(text: str) -> list[tuple[int, int]]:
    """Where the addresses stand: whole runs of digit groups, judged group by group."""
    found = []
    for run in re.finditer(r"[0-9]+(?:\.[0-9]+)*", text):
        groups = run.group().split(".")
        if len(groups) == 4 and all(g == str(int(g)) and int(g) < 256 for g in groups):
            found.append(run.span())
    return found


def _check(before: list[str | None], after: list[tuple[str | None, int]]) -> dict[str, str]:
    names: dict[str, str] = {}
    for text, (copy, count) in zip(before, after):
        spans = _addresses(text or "")
        assert count == len(spans)
        want, at = "", 0
        for begin, end in spans:
            place = len(want) + begin - at
            name = names.setdefault(text[begin:end], copy[place:place + 19])
            assert re.fullmatch("ip-[0-9a-f]{16}", name)
            want, at = want + text[at:begin] + name, end
        assert copy == (None if text is None else want + text[at:])
    assert len(set(names.values())) == len(names)
    return names


# Made-up lines around the rules for what is an address.
ODD_LINES = ["1.2.3.4", "1.2.3.4.5", "(192.0.2.1).", "192.0.2.1 192.0.2.1,192.0.2.10", "a192.0.2.1b", "01.2.3.4", "1.2.3.256",
             "1.2.3", "1..2.3.4.5", "1.2.3.4..5", ".1.2.3.4.", "0.0.0.0 255.255.255.255", "", " ", None, "٣1.2.3.4", "9" * 400 + ".1.2.3",
             "$1 \\1 10.0.0.1 $2", "1.2.3.4\n5.6.7.8\n", "x" * 100_000 + " 10.0.0.1"]


def test_addresses_in_odd_lines(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_LINES)], "id int, value string")
    first, again, other = ([(r["value"], r["addresses"]) for r in pseudonymise_addresses(rows, s).orderBy("id").collect()]
                           for s in ("one", "one", "two"))
    names = _check(ODD_LINES, first)
    assert again == first
    assert not set(names.values()) & set(_check(ODD_LINES, other).values())


def test_secret_is_not_in_plans(spark):
    rows = spark.createDataFrame([("10.0.0.1",)], "value string")
    plan = pseudonymise_addresses(rows, "a-made-up-secret")._jdf.queryExecution().toString()
    assert "a-made-up-secret" not in plan


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_pseudonymised_logs(spark, request, scale):
    folder = request.getfixturevalue(scale)
    copy = jobs.pseudonymised_logs(spark, folder)
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    assert copy.columns == [*lines.columns, "addresses"]
    keys = ["ts", "stream_id", "received_ns", "run_id"]
    assert copy.count() == lines.count() and copy.select(keys).exceptAll(lines.select(keys)).isEmpty()
    both = pseudonymise_addresses(lines.withColumn("before", F.col("value"))).collect()
    names = _check([r["before"] for r in both], [(r["value"], r["addresses"]) for r in both])
    assert copy.agg(F.sum("addresses")).first()[0] == sum(r["addresses"] for r in both) >= len(names) > 0


@pytest.mark.parametrize("scale", ["sf0001", "sf001", "odd"])
def test_forecast_matches_reference_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_same(jobs.hourly_volume_forecast(spark, folder), duck(folder), jobs.HOURLY_VOLUME_FORECAST_SQL, ["job", "hour", "forecast"])


@pytest.mark.parametrize("scale", ["sf0001", "sf001"])
def test_forecast_beats_last_week(spark, request, scale):
    folder = request.getfixturevalue(scale)
    forecast = jobs.hourly_volume_forecast(spark, folder).toPandas()
    con = duck(folder)
    con.register("forecast", forecast)
    ours, last_week = con.execute("""
        WITH seen AS (SELECT s.labels['job'] AS job, ts // 3600000000000 AS h, count(*) AS n
                      FROM log_lines l LEFT JOIN log_streams s ON l.stream_id = s.stream_id GROUP BY 1, 2)
        SELECT sum((forecast - coalesce(a.n, 0)) ** 2), sum((coalesce(b.n, 0) - coalesce(a.n, 0)) ** 2)
        FROM (SELECT *, epoch_ns(hour) // 3600000000000 AS h FROM forecast) f
        LEFT JOIN seen a ON a.job IS NOT DISTINCT FROM f.job AND a.h = f.h
        LEFT JOIN seen b ON b.job IS NOT DISTINCT FROM f.job AND b.h = f.h - 168""").fetchone()
    assert ours <= 0.85 * last_week
