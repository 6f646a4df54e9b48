"""Quality rules whose cutoffs are proven on labelled documents.

Each rule measures one share of a text, such as its repeated words. Among
documents labelled good, grouped by length, an exact binomial test tells for
which cutoffs the rule rejects at most a small share of good documents. The
tests are corrected for the number of rules and groups; within a rule they run
from the mildest cutoff down and stop at the first that fails.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .settle import settled, small_side
from .words import BETWEEN_WORDS, trimmed, word_list

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STEPS = 50


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words found twice or more, the first find included.

    Runs are compared by 64-bit hashes. Sorting brings equal runs together, so
    the work grows with n log n and not with the square of the text's length.
    """

    def next_to(a: Column) -> Column:
        return F.slice(a, F.lit(2), F.greatest(F.size(a), F.lit(1)))

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        twins = F.transform(F.array(placed), lambda s: F.flatten(F.zip_with(
            s, next_to(s), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))
            .otherwise(F.array().cast("array<int>")))))[0]
        starts = F.transform(F.array(F.array_sort(F.array_distinct(twins))), lambda p: F.zip_with(
            p, next_to(p), lambda a, b: F.least(F.lit(3), b - a)))[0]
        return F.aggregate(starts, F.lit(0), lambda total, x: total + x)

    def count(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(covered(runs))

    hashes = F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), lambda h: F.transform(
        F.arrays_zip(F.slice(h, F.lit(1), F.size(h) - 2), F.slice(h, F.lit(2), F.size(h) - 2), F.slice(h, F.lit(3), F.size(h) - 2)),
        lambda z: F.xxhash64(z)))[0]
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(F.transform(F.array(hashes), count)[0])


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts over every whole text: key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals.

    All are 0 for a null text.
    """
    filled = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(filled, "\n"), lambda x: trimmed(x) != "")

    def length_of(characters: str) -> Column:
        return F.length(filled) - F.length(F.translate(filled, characters, ""))

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .withColumn("words", word_list(F.col("text")))
            .select("key", F.size("words").cast("long").alias("n_words"),
                    F.length(F.translate(filled, BETWEEN_WORDS, "")).cast("long").alias("word_chars"),
                    length_of(SYMBOLS).cast("long").alias("n_symbols"),
                    F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
                    length_of(CAPITALS).cast("long").alias("n_capitals")))


def rule_steps() -> Column:
    """Each rule's share in steps from 0 to ``STEPS``, as an array in fixed order."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    shares = [F.col("n_symbols") / chars,            # markup and table signs
              F.col("n_capitals") / chars,           # shouting
              F.col("n_repeat_words") / words,       # repeated passages
              F.col("n_dup_lines") * 10 / words,     # repeated lines
              F.col("word_chars") / words / 20]      # overlong words
    return F.array(*[F.floor(F.least(s, F.lit(1.0)) * STEPS).cast("int") for s in shares])


def length_group() -> Column:
    """Documents of up to 200, up to 1,000 and more words are tested apart."""
    return F.when(F.col("n_words") <= 200, 0).when(F.col("n_words") <= 1000, 1).otherwise(2)


def binomial_tail(hits: Column, trials: Column, share: float) -> Column:
    """P(X <= hits) for X binomial with ``trials`` and ``share``; 1 where hits exceed the mean.

    Below the mean the terms shrink towards 0 hits, so they are summed from the largest one.
    """
    def upto(k: Column) -> Column:
        return F.when(k > 0, F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1)))).otherwise(F.array().cast("array<bigint>"))

    choose = F.aggregate(upto(hits), F.lit(0.0), lambda s, j: s + F.log((trials - hits + j) / j))
    largest = F.exp(choose + hits * math.log(share) + (trials - hits) * math.log(1 - share))
    odds = (1 - share) / share
    terms = F.aggregate(
        upto(hits), F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda s, j: F.struct((s["term"] * (hits - j + 1) * odds / (trials - hits + j)).alias("term"),
                              (s["total"] + s["term"] * (hits - j + 1) * odds / (trials - hits + j)).alias("total")),
        lambda s: s["total"])
    return F.when(hits > trials * share, F.lit(1.0)).otherwise(F.least(F.lit(1.0), largest * terms))


def safe_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05,
                 min_precision: float = 0.8) -> DataFrame:
    """(group, rule, cutoff): the lowest proven cutoff of each rule and length group that has one.

    ``labelled`` holds the measures and a column ``good`` (1 or 0). With
    probability 1 - ``error`` no group loses more than ``max_false_rejection``
    of its good documents to all rules together. A cutoff must also reject
    mostly bad documents, ``min_precision`` of those labelled.
    """
    steps = (labelled.where(F.col("good").isNotNull())
             .select(length_group().alias("group"), "good", F.posexplode(rule_steps()).alias("rule", "step"))
             # A document at one step is rejected by every cutoff up to it.
             .groupBy("group", "rule", "step").agg(F.sum("good").cast("long").alias("good"), F.count("*").alias("docs"))
             .select("group", "rule", "good", "docs", F.explode(F.sequence(F.lit(0), "step")).alias("cutoff"))
             .groupBy("group", "rule", "cutoff").agg(F.sum("good").alias("lost"), F.sum("docs").alias("rejected")))
    total = steps.where(F.col("cutoff") == 0).select("group", "rule", F.col("lost").alias("trials"))
    rules, groups = 5, 3
    tested = (steps.join(total, ["group", "rule"])
              .withColumn("chance", binomial_tail(F.col("lost"), F.col("trials"), max_false_rejection / rules)))
    proven = F.col("chance") <= error / (rules * groups)
    failed = tested.groupBy("group", "rule").agg(F.coalesce(F.max(F.when(~proven, F.col("cutoff"))), F.lit(-1)).alias("failed"))
    useful = F.col("rejected") - F.col("lost") >= min_precision * F.col("rejected")
    return (tested.join(failed, ["group", "rule"]).where((F.col("cutoff") > F.col("failed")) & useful)
            .groupBy("group", "rule").agg(F.min("cutoff").alias("cutoff")))


def judge_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "quality", **limits: float) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``.

    ``labels`` has ``key`` and ``label`` (1 good, 0 bad); null and repeated keys
    there are skipped or count once. A text of fewer than 50 words, or with over
    half its words repeated, fails outright. Others are kept unless a rule with a
    proven cutoff rejects them; with too few labels no rule has one.
    """
    measured = settled(text_measures(docs, key, text))
    good = (labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
            .agg(F.min(label).cast("long").alias("good")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    cutoffs = safe_cutoffs(measured.where(~failed).join(good, "key"), **limits)
    table = settled(cutoffs.groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    steps = rule_steps()
    rejected = reduce(lambda a, b: a | b, [
        F.coalesce(F.get(F.col("steps"), F.lit(r)) >= F.element_at("cutoffs", F.lit(r)), F.lit(False)) for r in range(5)])
    return (measured.withColumn("steps", steps).withColumn("group", length_group())
            .join(small_side(table), "group", "left")
            .select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & ~rejected).alias("kept")))
