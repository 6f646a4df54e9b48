"""Benchmark passages, vector codes and source differences against brute-force versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.llm import contamination, source_divergence, vector_codes


def some_words(rnd: random.Random, n: int, kinds: int = 40) -> str:
    return "".join(f"{rnd.choice('aBcé')}{rnd.randrange(kinds)}{rnd.choice([' ', ', ', ' - ', chr(10)])}" for _ in range(n))


def words_by_pattern(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def shared_by_brute_force(text: str | None, items: list[tuple]) -> tuple[int, set[int], set[str]]:
    words, hit, named = words_by_pattern(text), set(), set()
    for key, item in items:
        own = words_by_pattern(item)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                named |= {str(key)} if key is not None else set()
    return len(words), hit, named


def test_benchmark_passages(spark):
    rnd = random.Random(5)
    items = [(i, some_words(rnd, rnd.choice([12, 30, 60]))) for i in range(25)]
    # Short items, one without words, an item stored twice, one without a key, a common passage.
    common = some_words(rnd, 15)
    items += [(30, "A1 a2, zz9"), (31, "zz7"), (32, " ?! "), (33, None), (3, items[3][1]), (None, some_words(rnd, 20)), (34, common), (35, common + " tail")]
    docs = []
    for i in range(120):
        text = some_words(rnd, rnd.randrange(40))
        for _ in range(rnd.randrange(3)):
            own = words_by_pattern(rnd.choice(items)[1])
            start = rnd.randrange(len(own) + 1)
            text += " ".join(own[start:start + rnd.choice([9, 10, 11, 40])]).replace("a", "A") + "\n" + some_words(rnd, rnd.randrange(6))
        docs.append((i, text, "x"))
    docs += [(200, None, "x"), (201, "", "x"), (None, common, "x"), (1, common, "x"), docs[0], docs[0], (202, some_words(rnd, 20_000) + common, "x")]
    # The extra column is named like one of the result's.
    table = spark.createDataFrame(docs, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_passages(table, benchmark, sieve_bits=10)
    assert found.columns == ["doc_id", "n_words", "spans", "items"]
    got = Counter((r["doc_id"], r["n_words"], frozenset(w for s in r["spans"] for w in range(s["start"], s["end"])), tuple(r["items"]))
                  for r in found.collect())
    want = Counter()
    for key, text, _ in docs:
        n, hit, named = shared_by_brute_force(text, items)
        want[key, n, frozenset(hit), tuple(sorted(named))] += 1
    assert got == want
    assert sum(bool(hit) for _, _, hit, _ in want) > 30
    assert contamination.find_passages(table.limit(0), benchmark).count() == 0
    clean = contamination.find_passages(table, benchmark.limit(0))
    assert clean.where("size(spans) > 0 or size(items) > 0").count() == 0 and clean.count() == len(docs)


def coded_by_brute_force(rows: list[tuple], parts: int, entries: int, rounds: int):
    kept = [(key, [math.floor(1024 * x) for x in v]) for key, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v in kept] for p in range(parts)]
    books = [[list(x) for x in column[:entries]] for column in cut]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for column, book in zip(cut, books):
            at = [nearest(x, book)[1] for x in column]
            for entry in set(at):
                members = [x for x, i in zip(column, at) if i == entry]
                book[entry] = [sum(x) // len(members) for x in zip(*members)]
    final = [[nearest(x, book) for x in column] for column, book in zip(cut, books)]
    return Counter((key, tuple(f[i][1] for f in final), sum(f[i][0] for f in final)) for i, (key, _) in enumerate(kept)), books


@pytest.mark.parametrize("spread", [1.0, 20_000.0])
def test_vector_codes(spark, spread):
    rnd = random.Random(7)
    rows = [(i, [round(rnd.gauss(0, spread), 2) for _ in range(8)]) for i in range(150)]
    rows += [(200, None), (201, [None] * 8), (202, [float("nan")] * 8), (203, [float("inf")] + [0.0] * 7), (204, [0.0] * 8), (204, [0.0] * 8),
             (None, rows[0][1]), rows[1], rows[1]]
    table = spark.createDataFrame(rows + [(205, [1.0]), (206, [])], "vec_id long, embedding array<double>").repartition(5)
    codes, books = vector_codes.compress_vectors(table, parts=4, entries=12, rounds=4)
    want, want_books = coded_by_brute_force(rows, 4, 12, 4)
    assert [part.tolist() for part in books.parts] == want_books
    assert Counter((r["vec_id"], tuple(r["code"]), r["error"]) for r in codes.collect()) == want
    none, books = vector_codes.compress_vectors(table.limit(0))
    assert none.count() == 0 and sum(part.size for part in books.parts) == 0


def differences_by_brute_force(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    groups, holders = {}, {}
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        holders.setdefault(lang, Counter()).update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        own = {s: shares(c) for s, c in sources.items()}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in own.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), other) for other, q in own.items() if other != source]
            terms = [(-gap(p[t], whole[t]), t) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_source_differences(spark):
    rnd = random.Random(9)
    kinds = {"en": 60, "de": 25, "fr": 3}
    rows = []
    for i in range(300):
        lang = rnd.choice([*kinds, None])
        source = rnd.choice(["s1", "s1", "s1", "s2", "s3", "é", None])
        text = " ".join(f"{rnd.choice('aBü')}{chr(97 + min(int(rnd.expovariate(.2)), 25))}" for _ in range(rnd.randrange(kinds.get(lang, 9))))
        rows.append((lang, source, text))
    rows += [("en", "empty", None), ("en", "empty", ""), ("none", "a", "one"), ("none", "b", "12 ?"), ("single", "a", "x " * 30_000)] + rows[:5]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("item", F.lit(1)).repartition(4)
    found = source_divergence.audit_sources(docs)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == differences_by_brute_force(rows, 10, 10)
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0
