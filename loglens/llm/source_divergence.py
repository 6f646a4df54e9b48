"""How far the sources of a language differ in the terms they use.

Each source gives every term a share of its words, smoothed so that none is
zero. Two sources differ by the sum over all terms of the squared difference of
their shares over the sum of the shares. Most terms are missing from most
sources, so that sum is worked out for sources without terms and then corrected,
first for the terms of one source and then for those of both. The last part is
read off a frequent-pattern tree: every term is the path of the sources that
have it, most productive source first, and terms with a path's beginning in
common share its nodes, so each pair on a path is corrected once for all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .settle import written

# A-Z become lower case; ASCII characters that are no letters part terms.
TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
# Shares are whole numbers out of this many.
WHOLE = 1_000_000_000
# Terms counted, and pairs corrected, before a task hands on what it has summed up.
HELD_TERMS = 1_000_000
PAIRS_AT_ONCE = 500_000


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, lang_n, sources) of the terms in at least ``min_docs`` documents of a language.

    ``sources`` lists (source, n) with the occurrences in each source that has the term.
    Tasks send sums over many documents, dealt out by language and term at once,
    so no further shuffle is needed.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[tuple[str, str], Counter] = {}
        # Occurrences after the first in a document.
        repeats: dict[tuple[str, str], Counter] = {}

        def sums() -> Iterator[pa.RecordBatch]:
            for group, found in words.items():
                again, n = repeats[group], pa.array(found.values(), pa.int64())
                once = pa.array([n - again[t] if t in again else n for t, n in found.items()], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group[0]] * len(found), pa.string()), pa.array([group[1]] * len(found), pa.string()),
                     pa.array(found, pa.binary()).cast(pa.string()), n, once], names=["lang", "source", "term", "n", "docs"])
            words.clear()
            repeats.clear()

        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                group = (lang.as_py(), source.as_py())
                terms = text.as_py().encode("utf-8", "replace").translate(TERM_BYTES).split()
                words.setdefault(group, Counter()).update(terms)
                seen: set[bytes] = set()
                repeats.setdefault(group, Counter()).update([t for t in terms if t in seen or seen.add(t)])
            if sum(map(len, words.values())) > HELD_TERMS:
                yield from sums()
        yield from sums()

    return (docs.mapInArrow(counted, "lang string, source string, term string, n bigint, docs bigint")
            .repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"),
                                         F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share of a group of ``total`` occurrences over ``terms`` terms, out of ``WHOLE``; null without terms."""
    above = F.lit(WHOLE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    below = (total + 2 * terms).cast("decimal(20,0)")
    return F.when(terms > 0, 1 + F.call_function("div", above, below))


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def tree_nodes(starts: np.ndarray, items: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of the tree of sorted paths: the row that brings each in, its depth, and the terms passing it.

    Path ``i`` is ``items[starts[i]:starts[i + 1]]`` and stands for ``terms[i]``
    terms. A path brings in the nodes after its common beginning with the path before.
    """
    sizes, rows = np.diff(starts), np.arange(len(starts) - 1)
    found = []
    alike = np.zeros(len(rows), bool)
    alike[1:] = True
    for depth in range(int(sizes.max(initial=0))):
        here = sizes > depth
        at = np.where(here, starts[:-1] + depth, 0)
        alike[1:] &= here[1:] & here[:-1] & (items[at[1:]] == items[at[:-1]]).all(axis=1)
        brought = np.flatnonzero(here & ~alike)
        # Rows without this depth pass no node, so they add nothing to the one before.
        passing = np.add.reduceat(np.where(here, terms, 0), brought)
        found.append((brought, np.full(len(brought), depth), passing))
    return tuple(np.concatenate(x) for x in zip(*found))


def path_corrections(starts: np.ndarray, items: np.ndarray, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(pairs of sources, sums): every node corrected once with each node above it, for all terms that pass.

    Items are (source, share, share of a missing term).
    """
    row, depth, passing = tree_nodes(starts, items, terms)
    ends = np.cumsum(depth)
    done = 0
    while done < len(row):
        stop = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + PAIRS_AT_ONCE, "right")))
        pick = slice(done, stop)
        above = np.arange(depth[pick].sum()) - np.repeat(np.cumsum(depth[pick]) - depth[pick], depth[pick])
        first = np.repeat(starts[row[pick]], depth[pick])
        one, p, no_p = items[first + above].T
        two, q, no_q = items[first + np.repeat(depth[pick], depth[pick])].T
        values = np.repeat(passing[pick], depth[pick]) * (gaps(p, q) - gaps(p, no_q) - gaps(no_p, q) + gaps(no_p, no_q))
        pairs = one << 32 | two
        order = np.argsort(pairs)
        known, begin = np.unique(pairs[order], return_index=True)
        if len(known):
            yield known, np.add.reduceat(values[order], begin)
        done = stop


def shared_term_corrections(counts: DataFrame) -> DataFrame:
    """(lang, one, two, value) for places ``one`` < ``two``, from rows of lang, term, place, p and no_p.

    Equal paths are counted first and then dealt out in order, so neighbours share
    most of their path. A tree that is cut between two tasks gives the same sums.
    """
    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            edges = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                if not len(part):
                    continue
                starts = part.column(1).offsets.to_numpy()
                items = np.stack([x.to_numpy().astype(np.int64) for x in part.column(1).flatten().flatten()], axis=1)
                for pairs, sums in path_corrections(starts - starts[0], items, part.column(2).to_numpy()):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([langs[a]] * len(pairs), pa.string()), pa.array((pairs >> 32).astype(np.int32)),
                         pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(sums)], names=["lang", "one", "two", "value"])

    paths = (counts.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("place", "p", "no_p"))).alias("path"))
             .where(F.size("path") > 1).groupBy("lang", "path").agg(F.count("*").alias("terms")))
    return (paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
            .mapInArrow(walked, "lang string, one int, two int, value bigint")
            .groupBy("lang", "one", "two").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 10,
                  top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Terms are runs of letters and characters beyond ASCII, lower-cased in A-Z,
    that stand in at least ``min_docs`` documents of the language. Part ``pair``
    ranks the other sources by their difference, part ``term`` the ``top_terms``
    terms that the source uses more than its language as a whole. A null text,
    language or source counts as an empty one; repeated rows each count. A source
    without terms is compared like any other, a language without terms has
    differences of 0, and an empty table gives no rows.
    """
    given = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    terms = written(term_counts(given, min_docs), "kept-terms")
    kept = terms.select("lang", "term", "lang_n", F.inline("sources"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    order = Window.partitionBy("lang").orderBy(F.desc("own_terms"), "source")
    sources = written(
        given.select("lang", "source").distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0)
        .withColumn("no_p", share(F.lit(0), F.col("total"), F.col("terms")))
        .withColumn("place", F.row_number().over(order)), "sources")
    shares = (kept.join(sources, ["lang", "source"])
              .withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
              .withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marking = (shares.where(F.col("p") > F.col("q"))
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))
               .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))

    other = sources.select("lang", F.col("source").alias("item"), F.col("place").alias("other"), F.col("no_p").alias("no_q"))
    # What the terms of one source add, whatever the other source holds.
    own = (shares.groupBy("lang", "place", "p", "no_p").agg(F.count("*").alias("n"))
           .join(other, "lang").where(F.col("place") != F.col("other"))
           .groupBy("lang", F.least("place", "other").alias("one"), F.greatest("place", "other").alias("two"))
           .agg(F.sum(F.col("n") * (gap(F.col("p"), F.col("no_q")) - gap(F.col("no_p"), F.col("no_q")))).alias("value")))
    corrections = (own.unionByName(shared_term_corrections(shares))
                   .groupBy("lang", "one", "two").agg(F.sum("value").alias("correction")))
    pairs = (sources.join(other, "lang").where(F.col("place") != F.col("other"))
             .withColumn("one", F.least("place", "other")).withColumn("two", F.greatest("place", "other"))
             .join(corrections, ["lang", "one", "two"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce(F.col("terms") * gap(F.col("no_p"), F.col("no_q")) + F.coalesce("correction", F.lit(0)), F.lit(0)).alias("value"))
             .withColumn("rank", F.row_number().over(ranked)))
    return pairs.unionByName(marking)
