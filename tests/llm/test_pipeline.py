"""The corpus stages on small rows made up for the test, odd ones included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from loglens.llm import queries
from loglens.llm.settle import written

WORDS = {"en": "the and of house river walking morning with from small".split(),
         "de": "der und die haus fluss gehen morgen mit von klein".split()}


def prose(lang: str, seed: int, words: int = 60) -> str:
    rnd = random.Random(f"{lang}{seed}")
    return " ".join(rnd.choice(WORDS[lang]) + rnd.choice(["", "", "s", "e"]) for _ in range(words))


def table(spark, rows):
    rows = [(key, text, lang, source, len(text or ""), "kept") for key, text, lang, source in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")


def stages(spark, docs) -> list[list]:
    """Rows after every stage, each written and read again as in a full run."""
    out = []
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, ""), name)
        out.append(sorted(docs.collect(), key=lambda r: r["doc_id"]))
    return out


def test_stages_keep_clean_rows_and_columns(spark):
    notice = "All rights reserved by the society of small rivers"
    clean = [(i, f"{prose(lang, i, 30)}\n{notice}\n{prose(lang, 500 + i, 30)}", lang, "one") for i, lang in enumerate(["en", "de"] * 15)]
    odd = [(50, None, "en", "one"), (51, "", None, None), (52, "12 ??", "de", "one"), clean[4], (53, clean[6][1], "en", None)]
    languages, lines, copies, mixed, encoded = stages(spark, table(spark, clean + odd))
    assert [r["doc_id"] for r in languages] == sorted([*range(30), 4, 53])
    assert {r["score"] for r in languages + lines + copies + mixed} == {"kept"}
    texts = {key: text for key, text, *_ in clean + odd}
    assert all(r["text"] == (texts[r["doc_id"]] if r["doc_id"] == 0 else texts[r["doc_id"]].replace(f"{notice}\n", "")) for r in lines)
    assert all(r["n_chars"] == len(r["text"]) for r in lines)
    assert [r["doc_id"] for r in copies] == list(range(30))
    assert {r["doc_id"] for r in mixed} == {r["doc_id"] for r in encoded} == set(range(30))
    assert all(r["n_tokens"] == len(r["piece_ids"]) > 0 for r in encoded)


def test_stages_without_labels_or_rows(spark):
    rows = [(i, prose("en", i), None, None) for i in range(10)] + [(10, "7", None, None)]
    languages, *_, encoded = stages(spark, table(spark, rows))
    assert [r["doc_id"] for r in languages] == list(range(10)) and encoded
    assert stages(spark, table(spark, rows).limit(0)) == [[]] * 5


@pytest.mark.parametrize("query, label", [("document_languages", "lang"), ("document_quality_scores", "quality"), ("document_toxicity", "toxic")])
def test_nothing_is_learnt_from_held_out_rows(spark, tmp_path, query, label):
    docs = table(spark, [(i, prose(lang, i), lang, "one") for i, lang in enumerate(["en", "de"] * 60)])
    held = [r["doc_id"] for r in docs.where(queries.held_out(5, 0) if label == "quality" else queries.held_out(4, 2)).select("doc_id").collect()]
    results = []
    for name, turned in (("given", False), ("turned", True)):
        # Held-out rows carry the opposite label the second time.
        rows = [(i, (i + (turned and i in held)) % 2) for i in range(120)]
        labels = spark.createDataFrame([(i, x, x) for i, x in rows], "doc_id long, quality int, toxic int")
        langs = spark.createDataFrame([(i, ["en", "de"][x]) for i, x in rows], "doc_id long, lang string")
        docs.drop("lang").join(langs, "doc_id").write.parquet(str(tmp_path / name / "documents.parquet"))
        labels.write.parquet(str(tmp_path / name / "labels.parquet"))
        results.append(sorted(map(tuple, getattr(queries, query)(spark, str(tmp_path / name)).collect())))
    assert results[0] == results[1] and 0 < len(held) < 60
