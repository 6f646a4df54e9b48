"""Removing lines that recur across documents, by a template tree.

A line's path through the tree is its number of words, then its leading words.
The leaf generalises what varies: words with a digit become a placeholder, unless
they make up half of the line, and of a long line one quarter may be left open, the
leading one in a branch of its own. So lines of one template agree in most of their
words. A template that recurs in many otherwise different documents is boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .settle import written

# Words that hold a digit: counts, dates, identifiers, addresses.
VARIABLE_WORD = "[^\\x20\\x09-\\x0D]*[0-9][^\\x20\\x09-\\x0D]*"
# Lines of so many words are also compared by their halves when documents are told apart.
MIN_HALVED_WORDS = 6
# Equal parts of a long line, any one of which may vary.
OPEN_PARTS = 4


def template_words(line: Column) -> Column:
    """The line's words, those with a digit as ``0`` unless half of the line or more are such."""
    plain = F.split(F.trim(line), " ")
    masked = F.split(F.trim(F.regexp_replace(line, VARIABLE_WORD, "0")), " ")
    constant = F.transform(F.array(masked), lambda w: F.when(2 * F.size(F.filter(w, lambda x: x == "0")) < F.size(w), w))[0]
    return F.when(line.rlike("[0-9]"), F.coalesce(constant, plain)).otherwise(plain)


def line_templates(line: Column, min_words: int, min_general_words: int, halves: bool = False) -> Column:
    """Hashes of the templates a line belongs to; none for a line of fewer than ``min_words`` words.

    The first is the whole line's. A line of ``min_general_words`` words also has
    one for each quarter of it left open. Words are told apart by single spaces here:
    equal lines are split alike. With ``halves``, both plain halves of a shorter
    line of ``MIN_HALVED_WORDS`` words are added. One of the templates then
    outlives any single changed word.
    """
    places = F.array(*map(F.lit, range(OPEN_PARTS)))

    def leaves(w: Column) -> Column:
        count = F.size(w)
        whole = F.xxhash64(count, F.lit(-1), w)

        def edge(i: Column) -> Column:
            return (count * i / OPEN_PARTS).cast("int")

        parts = F.transform(places, lambda i: F.xxhash64(F.slice(w, edge(i) + 1, edge(i + 1) - edge(i))))
        # The whole line is hashed from its parts too, with none of them open.
        general = F.transform(F.array(parts), lambda p: F.transform(F.array(F.lit(-1), *map(F.lit, range(OPEN_PARTS))), lambda i: F.xxhash64(
            count, i, F.transform(p, lambda part, j: F.when(i != j, part)))))[0]
        found = F.when(count < min_words, F.array().cast("array<bigint>"))
        if halves:
            half = (count / 2).cast("int")
            both = F.array(whole, F.xxhash64(count, F.lit(-2), F.slice(w, F.lit(1), half)),
                           F.xxhash64(count, F.lit(-3), F.slice(w, half + 1, count)))
            found = found.when(count.between(MIN_HALVED_WORDS, min_general_words - 1), both)
        return found.when(count < min_general_words, F.array(whole)).otherwise(general)

    # The one-element array names the words once, so they are split once per line.
    return F.transform(F.array(template_words(line)), leaves)[0]


def longer_than(line: Column, words: int) -> Column:
    """Whether a line has more than so many words; only lines of enough characters are split to count them."""
    return (F.length(line) > 2 * words) & (F.size(F.split(F.trim(line), " ")) > words)


def other_lines(leaves: DataFrame, shared: DataFrame, min_docs: int) -> DataFrame:
    """(copy, marks, distinct): for each text the rarest templates of two of its lines, rarest first.

    Templates far rarer than another one of their line don't count: they come
    from a changed word. So a change takes marks away but adds none, and near
    copies agree in their rarest mark. A text is distinct if it has lines of its
    own, and no fewer than lines that stand in some but not ``min_docs`` documents.
    """
    rarest = F.array_min(F.filter("found", lambda x: 2 * x["docs"] > F.array_max("found")["docs"]))
    # Each line once as if it stood here only, which its shared templates then overrule.
    lines = (leaves.where(F.col("template") == F.col("line")).select("copy", "line", "template", F.lit(1).cast("long").alias("docs"))
             .union(shared.select("copy", "line", "template", "docs"))
             .groupBy("copy", "line").agg(F.collect_set(F.struct("docs", "template")).alias("found"))
             .select("copy", "line", rarest.alias("top")))
    mark = F.struct("top.docs", "top.template", "line")
    own, few = F.count_if(F.col("top.docs") == 1), F.count_if(F.col("top.docs").between(2, min_docs - 1))
    return lines.groupBy("copy").agg(F.slice(F.array_sort(F.collect_list(mark)), 1, 2).alias("marks"),
                                     ((own > 0) & (own >= few)).alias("distinct"))


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 5,
                         min_words: int = 3, min_general_words: int = 16, passage_words: int = 50,
                         dropped: str | None = None) -> DataFrame:
    """Take lines of recurring templates out of ``text``; all other columns stay as they are.

    A template recurs when it occurs in at least ``min_docs`` documents that
    differ in the rarest of their other lines. Copies of a document agree in it and count
    once, however many there are, so lines that only they share stay for
    near-duplicate removal to judge. For a line of more than ``passage_words``
    words two documents suffice that have little else in common. The document with the smallest key keeps its line, so no
    wording leaves the corpus altogether. Lines of fewer than ``min_words``
    words stay. A null or empty text, and a row with a null key, stays as it is;
    rows equal in key and text are treated alike. ``dropped`` names a column to
    hold the number of lines taken out.
    """
    lines = F.split(F.col(text), "\n")
    leaves = written(
        docs.where(F.col(key).isNotNull())
        .select(F.col(key).alias("key"), F.xxhash64(text).alias("copy"), F.explode(F.transform(lines, lambda x: F.struct(
            line_templates(x, min_words, min_general_words, halves=True).alias("templates"), longer_than(x, passage_words).alias("passage")))).alias("found"))
        .select("key", "copy", F.get("found.templates", F.lit(0)).alias("line"), "found.passage",
                F.explode("found.templates").alias("template"))
        .withColumn("passage", F.col("passage") & (F.col("template") == F.col("line"))), "line-templates")
    # A template of one text can't recur, however often it stands there; most are such.
    known = (leaves.groupBy("template").agg(F.count_distinct("copy").alias("docs"), F.min("key").alias("first"))
             .where("docs > 1"))
    shared = written(leaves.join(known, "template"), "shared-templates")
    one, two = F.get("marks", F.lit(0)), F.get("marks", F.lit(1))
    rest = F.when(one["line"] != F.col("line"), one["template"]).otherwise(two["template"])
    recurring = (shared.select("copy", "line", "template", "passage").distinct()
                 .join(other_lines(leaves, shared, min_docs), "copy")
                 .groupBy("template", "passage", rest.alias("rest")).agg(F.max("distinct").alias("distinct"))
                 .groupBy("template", "passage").agg(F.count("*").alias("settings"), F.count_if("distinct").alias("distinct"))
                 .where((F.col("settings") >= min_docs) | (F.col("passage") & (F.col("distinct") >= 2)))
                 .select("template").distinct())
    out = (shared.join(recurring, "template", "left_semi").where(F.col("key") != F.col("first"))
           .groupBy(F.col("key").alias("__key"), F.col("copy").alias("__copy"))
           .agg(F.collect_set("template").alias("__templates")))
    kept = F.filter(lines, lambda x: ~F.arrays_overlap(line_templates(x, min_words, min_general_words), F.col("__templates")))
    joined = docs.join(out, (F.col(key) == F.col("__key")) & (F.xxhash64(F.col(text)) == F.col("__copy")), "left")
    cleaned = joined.withColumn("__kept", F.when(F.col("__templates").isNotNull(), kept))
    if dropped:
        cleaned = cleaned.withColumn(dropped, F.when(F.col("__kept").isNotNull(), F.size(lines) - F.size("__kept")).otherwise(0))
    return (cleaned.withColumn(text, F.coalesce(F.array_join("__kept", "\n"), F.col(text)))
            .drop("__key", "__copy", "__templates", "__kept"))
