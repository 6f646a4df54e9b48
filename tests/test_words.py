"""The word splitter: documented cases and generated strings against a model of the JVM split."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions.text import tokens

CASES = [
    ("a b a", ["a", "b", "a"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a b  ", ["a", "b"]),
    ("", [""]), ("   ", []), ("a\ta", ["a\ta"]), ("a \n", ["a", "\n"]), ("é É", ["é", "É"]), (None, None),
]


def jvm_split(s: str) -> list[str]:
    """Java's String.split(" "): split at every space, then drop trailing empty strings."""
    parts = s.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and s != "":
        return []
    return parts


def _split_all(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["t"] for r in df.select("i", tokens("v").alias("t")).orderBy("i").collect()]


def test_documented_cases(spark):
    got = _split_all(spark, [v for v, _ in CASES])
    assert got == [want for _, want in CASES]


def test_model_matches_documented_cases():
    for v, want in CASES:
        if v is not None:
            assert jvm_split(v) == want, v


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\né", max_size=8), min_size=1, max_size=30))
def test_generated_strings(spark, values):
    assert _split_all(spark, values) == [jvm_split(v) for v in values]


def test_word_count_law(spark, sf0001):
    from loglens.plans import logs

    counted = logs.word_count(spark, sf0001).agg(F.sum("count")).first()[0]
    assert counted == logs.tokenize(spark, sf0001).count()
