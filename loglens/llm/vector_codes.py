"""Short codes for vectors: each part is replaced by its nearest codebook entry.

Vectors are whole numbers here. The values that a dimension takes in a block of
rows form its dictionary, and the squared difference of every dictionary value
to every codebook entry is tabulated once. The distances of a part are then
table rows, gathered by the values' places in the dictionaries and added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .settle import settled

# Rows whose distances to all entries are held at once.
ROWS_AT_ONCE = 2048
# Components beyond this can't be squared and added in 64 bits.
MOST = 1 << 27


@dataclass(frozen=True)
class Codebooks:
    """One array (entries, dimensions) of whole numbers for each part of a vector."""

    parts: tuple[np.ndarray, ...]


def part_bounds(dimensions: int, parts: int) -> list[int]:
    """Where the parts begin and end; if they can't be equal, the first are one longer."""
    return [0, *np.cumsum([len(x) for x in np.array_split(np.arange(dimensions), parts)]).tolist()]


def nearest_entries(values: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each row; ties go to the lower index."""
    largest = max(int(np.abs(values).max(initial=0)), int(np.abs(book).max(initial=0)))
    kind = np.int32 if 4 * largest * largest * max(1, values.shape[1]) < 2 ** 31 else np.int64
    tables, codes = [], []
    for dimension in range(values.shape[1]):
        known, code = np.unique(values[:, dimension], return_inverse=True)
        tables.append(((known[:, None] - book[None, :, dimension]) ** 2).astype(kind))
        codes.append(code)
    index, distance = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    for start in range(0, len(values), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        total = np.zeros((len(values[rows]), len(book)), kind)
        for table, code in zip(tables, codes):
            total += table[code[rows]]
        index[rows] = total.argmin(axis=1)
        distance[rows] = total.min(axis=1)
    return index, distance


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, *keep, whole) of the usable rows: components times ``scale``, rounded down."""
    values = F.col(vector).cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rounded = F.transform(values, lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(MOST)), F.lit(-MOST)))
    return vectors.where(usable).select(F.col(key).alias("key"), *keep, rounded.alias("whole"))


def moved(rows: DataFrame, books: Codebooks, bounds: list[int]) -> Codebooks:
    """Every entry at the rounded-down mean of the parts nearest to it; entries without parts stay.

    Each task sends one sum per entry and dimension, however many rows it holds.
    """
    dimensions = bounds[-1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books.parts]
        for batch in batches:
            values = matrix(batch.column(0), dimensions)
            for part, book in enumerate(books.parts):
                own = values[:, bounds[part]:bounds[part + 1]]
                index, _ = nearest_entries(own, book)
                order = np.argsort(index, kind="stable")
                used, starts, counts = np.unique(index[order], return_index=True, return_counts=True)
                totals[part][used, 0] += counts
                totals[part][used, 1:] += np.add.reduceat(own[order], starts, axis=0)
        for part, total in enumerate(totals):
            used = np.flatnonzero(total[:, 0])
            wide = total.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used) * wide, part, np.int32)), pa.array(np.repeat(used, wide).astype(np.int32)),
                 pa.array(np.tile(np.arange(wide, dtype=np.int32), len(used))), pa.array(total[used].ravel())],
                names=["part", "entry", "place", "total"])

    found = [np.zeros((len(b), b.shape[1] + 1), object) for b in books.parts]
    summed = (rows.select("whole").mapInArrow(sums, "part int, entry int, place int, total bigint")
              .groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    for r in summed.collect():
        found[r["part"]][r["entry"], r["place"]] = int(r["total"])
    books_after = []
    for book, total in zip(books.parts, found):
        after = book.copy()
        for entry in np.flatnonzero(total[:, 0]):
            after[entry] = [int(t) // int(total[entry, 0]) for t in total[entry, 1:]]
        books_after.append(after)
    return Codebooks(tuple(books_after))


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (),
                     scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, Codebooks]:
    """(``key``, *keep, code, error) of the usable rows, and the codebooks.

    Components times ``scale`` are rounded down (and held within 2^27). Codebooks
    start as the parts of the ``entries`` rows with the smallest keys and move
    ``rounds`` times. ``code`` has one codebook index per part and ``error`` the
    squared distance to the coded vector. Rows whose vector is null or holds a
    null or non-finite component are left out, as are those of another length
    than most (of equally many: the longest). Repeated rows each count; rows that
    share a key are ordered by their vectors, and null keys come last. Empty
    vectors are left out, and an empty table gives no rows and empty codebooks.
    """
    whole = settled(whole_vectors(vectors, key, vector, scale, keep))
    usual = whole.groupBy(F.size("whole").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    dimensions = usual["n"] if usual else 0
    rows = whole.where(F.size("whole") == dimensions)
    bounds = part_bounds(dimensions, parts)
    first = [r["whole"] for r in rows.orderBy(F.col("key").asc_nulls_last(), "whole").limit(entries).select("whole").collect()]
    start = np.array(first, np.int64).reshape(len(first), dimensions)
    books = Codebooks(tuple(start[:, a:b] for a, b in zip(bounds, bounds[1:])))
    if first:
        for _ in range(rounds):
            books = moved(rows, books, bounds)

    @F.arrow_udf("struct<code:array<int>,error:bigint>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = matrix(batch, dimensions)
            found = [nearest_entries(values[:, a:b], book) for a, b, book in zip(bounds, bounds[1:], books.parts)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.int32)
            ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(codes.ravel())),
                                              pa.array(sum(distance for _, distance in found))], names=["code", "error"])

    return (rows.withColumn("coded", coded(F.col("whole")))
            .select(F.col("key").alias(key), *keep, "coded.code", "coded.error")), books
