"""Scans and tails on recorded responses, against a plain walk through the same tables."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglens.operators.recorded import answers, scan_recorded
from loglens.plans import recorded
from loglens.session import scratch_path


def walk_range(answered: dict, query: str, start: int, end: int, width: int | None, cap: int | None):
    """(entries, fault) of one scan, request by request."""
    width = width or end - start + 1
    open_slices = [(a, min(a + width - 1, end)) for a in range(start, end + 1, width)]
    entries, faults = [], []
    while open_slices:
        a, b = open_slices.pop()
        status, body = answered.get((query, a, b + 1), (None, ""))
        if status != 200:
            faults.append((a, "no_response" if status is None else f"http_{status}"))
            continue
        try:
            found = [item for stream in json.loads(body)["data"]["result"] for item in stream["values"]]
        except (ValueError, KeyError, TypeError):
            faults.append((a, "undecodable"))
            continue
        if cap and len(found) >= cap:
            middle = a + (b - a) // 2
            if a == b:
                faults.append((a, "overfull_nanosecond"))
            else:
                open_slices += [(a, middle), (middle + 1, b)]
            continue
        entries += [(int(ts), line) for ts, line, *_ in found if a <= int(ts) <= b]
    # A request that was never recorded is only reported where nothing else failed.
    faults.sort(key=lambda f: (f[1] == "no_response", f[0]))
    return ([], faults[0][1]) if faults else (entries, None)


def tables(folder: str):
    sources = {r["source_id"]: r for r in pq.read_table(f"{folder}/http_sources.parquet").to_pylist()}
    answered = {}
    for r in sorted(pq.read_table(f"{folder}/http_exchanges.parquet").to_pylist(), key=lambda r: -r["exchange_id"]):
        answered[r["query"], r["start_ns"], r["end_ns"]] = (r["status"], r["body"])
    triggers: dict[int, dict[int, int]] = {}
    for r in pq.read_table(f"{folder}/http_triggers.parquet").to_pylist():
        clocks = triggers.setdefault(r["source_id"], {})
        clocks[r["trigger_no"]] = min(r["clock_ns"], clocks.get(r["trigger_no"], r["clock_ns"]))
    return sources, answered, triggers


def counted(rows) -> Counter:
    """Rows with the reasons of undecodable bodies made one."""
    known = ("http_", "no_response", "overfull")
    return Counter((*r[:-1], r[-1] if r[-1] is None or r[-1].startswith(known) else "undecodable") for r in map(tuple, rows))


def expected_scan(folder: str) -> Counter:
    sources, answered, _ = tables(folder)
    want = []
    for key, s in sources.items():
        if s["end_ns"] is not None:
            entries, fault = walk_range(answered, s["query"], s["start_ns"], s["end_ns"], s["slice_ns"], s["max_entries"])
            want += [(key, None, None, fault)] if fault else [(key, *e, None) for e in entries]
    return counted(want)


def expected_tail(folder: str) -> Counter:
    sources, answered, triggers = tables(folder)
    want = []
    for key, s in sources.items():
        end, fault = s["start_ns"] - 1, None
        for number, clock in sorted(triggers.get(key, {}).items()) if s["end_ns"] is None else ():
            now = clock // 10**9 * 10**9
            if now > end and not fault:
                entries, fault = walk_range(answered, s["query"], end + 1, now, s["slice_ns"], s["max_entries"])
                want += [(key, number, None, None, fault)] if fault else [(key, number, *e, None) for e in entries]
            end = max(end, now)
    return counted(want)


@pytest.mark.parametrize("tables_of", ["sf001", "odd"])
def test_range_scans_equal_a_walk(spark, request, tables_of):
    folder = request.getfixturevalue(tables_of)
    want = expected_scan(folder)
    assert counted(recorded.http_range_scan(spark, folder).collect()) == want
    assert {fault for *_, fault in want} >= {None, "http_401", "undecodable", "overfull_nanosecond"}


@pytest.mark.parametrize("tables_of", ["sf001", "odd"])
def test_tails_equal_a_walk(spark, request, tables_of):
    folder = request.getfixturevalue(tables_of)
    assert counted(recorded.http_stream_source(spark, folder).collect()) == expected_tail(folder)


def test_tail_goes_on_after_stops(spark, sf0001, tmp_path):
    for name in ("http_sources", "http_exchanges"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    triggers = spark.read.parquet(f"{sf0001}/http_triggers.parquet").checkpoint()
    state = scratch_path(spark, "tail")
    ends = []
    for part in ("trigger_no < 4", "trigger_no between 4 and 9", "trigger_no between 8 and 9", "trigger_no > 9"):
        triggers.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "http_triggers.parquet"))
        got = recorded.http_stream_source(spark, str(tmp_path), state)
        ends.append(got.agg(F.max("trigger_no")).first()[0])
    assert counted(got.collect()) == expected_tail(sf0001)
    assert ends == sorted(ends) and ends[0] < 4 < ends[-1]


# Two sources and their responses, made up for the test; "q" allows two entries a response.
def body(*entries: tuple[int, str]) -> str:
    return json.dumps({"data": {"result": [{"stream": {}, "values": [[str(ts), line] for ts, line in entries]}]}})


def test_each_failure_gives_one_row(spark):
    exchanges = spark.createDataFrame([
        (1, "q", 0, 8, 200, body((1, "a"), (1, "a"))), (2, "q", 0, 4, 200, body((1, "a"))), (3, "q", 4, 8, 200, body((8, "next"))),
        (4, "gap", 0, 8, 200, body((0, "a"), (7, "b"))), (5, "gap", 0, 4, 200, body((0, "a"))),
        (6, "down", 0, 4, 200, body((0, "a"))), (7, "down", 4, 8, 503, "busy")],
        "exchange_id long, query string, start_ns long, end_ns long, status int, body string")
    ranges = spark.createDataFrame([(1, "q", 0, 7, None, 2), (2, "gap", 0, 7, None, 2), (3, "down", 0, 7, 4, None), (4, "none", 0, 7, None, None),
                                    (5, "q", 7, 0, None, None), (6, "q", 0, 7, None, None)],
                                   "id long, query string, range_start long, range_end long, slice_ns long, max_entries int")
    got = sorted(map(tuple, scan_recorded(ranges, answers(exchanges), ["id"]).collect()), key=str)
    assert got == [(1, 1, "a", None), (2, None, None, "no_response"), (3, None, None, "http_503"), (4, None, None, "no_response"),
                   (6, 1, "a", None), (6, 1, "a", None)]
    assert scan_recorded(ranges.limit(0), answers(exchanges.limit(0)), ["id"]).count() == 0
