"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found through fuzzy keys from the
Golay code, compared bit by bit and joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .golay import MAX_BITS, fuzzy_keys
from .settle import settled, written

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
# Shingles hashed and counted at once: bounds memory for very long texts.
SHINGLES_AT_ONCE = 50_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a whole text, 0 if it has no words.

    A-Z are lower-cased, words lie between white space, and every run of
    ``shingle_words`` words counts as often as it occurs (a shorter text is one
    run). A bit is set if more than half of the runs' hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    begin, end = starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, last, SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(begin[k:k + SHINGLES_AT_ONCE], end[k:k + SHINGLES_AT_ONCE])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str, shingle_words: int, into: str) -> DataFrame:
    """Add each row's fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint(v.as_py(), shingle_words) for v in batch], dtype=np.uint64).view(np.int64))

    return docs.withColumn(into, hashed(F.col(text)))


def linked_roots(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of one member of its group under links of ``max_bits``.

    Groups grow from a seed over the members not yet reached, so a dense group
    costs about one comparison per member.
    """
    roots = np.arange(len(prints))
    left = np.arange(len(prints))
    while len(left):
        root, left = left[0], left[1:]
        frontier = [root]
        while frontier and len(left):
            close = np.bitwise_count(prints[left] ^ prints[frontier.pop()]) <= max_bits
            reached, left = left[close], left[~close]
            roots[reached] = root
            frontier.extend(reached.tolist())
    return roots


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (one, two) that connect distinct fingerprints (column ``print``) at most ``max_bits`` apart.

    Fingerprints meet under their fuzzy keys. Per key only a spanning star of
    each group is returned, never all its pairs; together the stars connect
    exactly what the single links connect.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"fuzzy keys find fingerprints at most {MAX_BITS} bits apart, not {max_bits}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(values), 1000):
                part = values[start:start + 1000]
                keys, rows = fuzzy_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], names=["key", "print"])

    def connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(final: bool) -> pa.RecordBatch:
            keys, values = (np.concatenate(x) for x in zip(*held))
            edges = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
            whole = len(edges) - 1 if final else len(edges) - 2
            rest = edges[whole]
            held[:] = [(keys[rest:], values[rest:])]
            one, two = [], []
            for k in np.flatnonzero(np.diff(edges[:whole + 1]) > 1):
                group = values[edges[k]:edges[k + 1]]
                roots = linked_roots(group.view(np.uint64), max_bits)
                moved = roots != np.arange(len(group))
                one.append(group[moved])
                two.append(group[roots[moved]])
            none = np.array([], dtype=np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *one])), pa.array(np.concatenate([none, *two]))],
                                              names=["one", "two"])

        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            held.append((keys, batch.column(1).to_numpy(zero_copy_only=False)))
            # Rows come in key order; wait while all that is held has one key.
            if len(keys) and keys[-1] != held[0][0][0]:
                yield links(final=False)
        if held:
            yield links(final=True)

    return (prints.select("print").mapInArrow(keyed, "key long, print long")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(connected, "one long, two long").distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                          max_bits: int = 4) -> DataFrame:
    """(``key``, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest key that links lead to, the row's own
    included. ``fingerprint`` is written as 16 hexadecimal digits. Texts without
    words have fingerprint 0 and are linked like others; equal texts are
    compared once. A null key keeps its row and is never a component's id
    unless all keys there are null.
    """
    marked = settled(add_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")),
                                      "text", shingle_words, "print").select("key", "print"))
    distinct = settled(marked.groupBy("print").agg(F.min("key").alias("least")))
    roots = components(near_links(distinct, max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "print"))
    ids = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(ids, "root").select("print", "component_id")
    return (marked.join(named, "print")
            .select(F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest key; columns unchanged.

    Of rows that share this key one stays. A null key comes after all others.
    """
    # Row numbers hold only once they are written.
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    ranked = rows.select(F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col("__row").alias("row")).alias("rank"),
                         F.col(text).alias("text"))
    kept = near_duplicate_groups(ranked, "rank", "text", shingle_words, max_bits).select(F.col("component_id.row").alias("__row")).distinct()
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)
