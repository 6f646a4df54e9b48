"""Passages of benchmark items inside documents, found by winnowing.

A window is a run of ``window_words`` words. Every window of a text is marked by
the smallest hash among its shorter word runs; neighbouring windows mostly share
their mark, so a text has few of them. Equal windows have equal marks, wherever
they stand. Marks of documents therefore meet those of items first, and each
meeting is extended to the whole window and compared there. Every shared span
of at least ``window_words`` words is found, and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .settle import written

# A-Z become lower case; all other ASCII characters but digits and a-z part words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() and not chr(b).isupper()
                   else b + 32 if chr(b).isupper() else 32 for b in range(256))
WINDOW = pa.struct([("start", pa.int32()), ("size", pa.int32()), ("mark", pa.int64()), ("window", pa.binary())])
WINDOWS = "array<struct<start:int,size:int,mark:bigint,window:binary>>"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def window_marks(hashes: np.ndarray, size: int, run_words: int) -> np.ndarray:
    """The mark of every window of ``size`` words, from one hash per word: the least of its runs' hashes."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    last = len(hashes) - run_words + 1
    runs = np.zeros(last, np.uint64)
    for i in range(run_words):
        runs = runs * MULTIPLIER + hashes[i:last + i]
    runs ^= runs >> np.uint64(32)
    runs *= MULTIPLIER
    runs ^= runs >> np.uint64(29)
    count = len(hashes) - size + 1
    marks = runs[:count].copy()
    for i in range(1, size - run_words + 1):
        np.minimum(marks, runs[i:count + i], out=marks)
    return marks


class Sieve:
    """A bit per slot of marks; a mark whose slot is empty belongs to no item."""

    def __init__(self, words: np.ndarray):
        self.words, self.mask = words, np.uint64(64 * len(words) - 1)

    def passes(self, marks: np.ndarray) -> np.ndarray:
        slots = marks & self.mask
        return (self.words[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def marked_windows(words: list[bytes], sizes: list[int], window_words: int, run_words: int,
                   sieve: Sieve | None = None) -> list[dict]:
    """Windows of the given sizes that pass the sieve, each with its place, mark and digest.

    Shorter windows than ``window_words`` stand for whole short items and are their own run.
    """
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    found = []
    for size in sizes:
        marks = window_marks(hashes, size, run_words if size == window_words else size)
        places = range(len(marks)) if sieve is None else np.flatnonzero(sieve.passes(marks)).tolist()
        signed = marks.view(np.int64)
        found += [{"start": i, "size": size, "mark": int(signed[i]),
                   "window": sha256(b" ".join(words[i:i + size])).digest()} for i in places]
    return found


def item_windows(items: DataFrame, key: str, text: str, window_words: int, run_words: int) -> DataFrame:
    """(item, size, mark, window) of every item; one of fewer words, but not none, is one window."""

    @F.arrow_udf(WINDOWS)
    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            split = (words_of(v.as_py()) for v in batch)
            yield pa.array([marked_windows(w, [min(len(w), window_words)] if w else [], window_words, run_words)
                            for w in split], pa.list_(WINDOW))

    return (items.select(F.col(key).cast("string").alias("item"), F.explode(windows(F.col(text))).alias("w"))
            .select("item", "w.size", "w.mark", "w.window").distinct())


def mark_sieve(windows: DataFrame, bits: int) -> Sieve:
    """A sieve of ``2 ** bits`` slots, whatever the number of items: at most ``2 ** (bits - 6)`` rows reach the driver."""
    slot = F.col("mark").bitwiseAND((1 << bits) - 1)
    rows = (windows.select(F.shiftright(slot, 6).alias("at"), F.expr(f"shiftleft(1L, int(mark & {63}))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("word")).toArrow())
    words = np.zeros(1 << (bits - 6), np.int64)
    words[rows["at"].to_numpy()] = rows["word"].to_numpy()
    return Sieve(words.view(np.uint64))


def merged_spans(spans: Column) -> Column:
    """Overlapping or touching (start, end) word spans made one, in order."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        rest = F.slice(done, F.lit(1), F.size(done) - 1)
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["start"] <= last["end"], F.concat(rest, F.array(longer)))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(F.array_sort(spans), none, add)


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", window_words: int = 10, run_words: int = 5, sieve_bits: int = 24) -> DataFrame:
    """(``key``, n_words, spans, items) for every row of ``docs``.

    ``spans`` are the document's word ranges (start, end) that lie in a run of
    ``window_words`` words it shares with an item, or in a whole item of fewer
    words; ``items`` are the keys of these items as sorted text. Both are empty
    without a match and for a null or empty text. Repeated rows each give their
    own row, a null ``key`` included. Items that share a key are one item, one without a
    key marks words but is not named, and one without words matches nothing.

    Only a sieve of fixed size goes to all tasks. With very many items more
    windows pass it by chance and are sorted out by the join that follows.
    """
    windows = written(item_windows(items, item_key, item_text, window_words, run_words), "item-windows")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    sieve = mark_sieve(windows, sieve_bits)

    @F.arrow_udf(f"struct<n_words:bigint,windows:{WINDOWS}>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, found = [], []
            for value in batch:
                words = words_of(value.as_py())
                counts.append(len(words))
                found.append(marked_windows(words, sizes, window_words, run_words, sieve))
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, pa.list_(WINDOW))],
                                             names=["n_words", "windows"])

    # Row numbers hold only once they are written.
    scanned = written(docs.select(F.col(key).alias("key"), scan(F.col(text)).alias("scan"))
                      .select("key", "scan.*", F.monotonically_increasing_id().alias("row")), "scanned-documents")
    # Windows of one passage mostly stand in the same items, so each set of items is numbered and stored once.
    holders = windows.groupBy("mark", "window").agg(F.array_sort(F.collect_set("item")).alias("items"))
    sets = written(holders.select("items").distinct().withColumn("set", F.monotonically_increasing_id()), "item-sets")
    matches = (scanned.select("row", F.explode("windows").alias("w")).select("row", "w.*")
               .join(holders.join(sets, "items").select("mark", "window", "set"), ["mark", "window"])
               .groupBy("row").agg(F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end"))).alias("spans"),
                                   F.array_sort(F.collect_set("set")).alias("sets")))
    matches = written(matches.withColumn("spans", merged_spans(F.col("spans"))), "matched-documents")
    # Documents with the same passages share one list of items.
    named = (matches.select("sets").distinct().select("sets", F.explode("sets").alias("set")).join(sets, "set")
             .select("sets", F.explode_outer("items").alias("item"))
             .groupBy("sets").agg(F.array_sort(F.collect_set("item")).alias("items")))
    found = matches.join(named, "sets").select("row", "spans", "items")
    return (scanned.select("key", "n_words", "row").join(found, "row", "left")
            .select(F.col("key").alias(key), "n_words",
                    F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
