"""Nearest neighbours of a set of queries along shifted Hilbert curves.

Each ordering projects the vectors onto a few directions, shifts the grid and
sorts by the place on the Hilbert curve. Spark range-partitions the orderings;
inside them each query meets the windows of rows around its place. What the
orderings find is merged and reranked by distance. An exact check completes the
lists: it goes through the first curve and skips stretches that lie farther from a
query than the neighbours it has. Vectors that fill all their dimensions evenly have
no order along which neighbours keep together, and none of their stretches can be skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .hilbert import hilbert_keys
from .settle import settled

DIMENSIONS, BITS = 7, 9
STRETCH = 64  # rows of the curve that the exact check takes or skips together
FOUND = "query_id long, vec_id long, score double"


def matrix(vectors: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """An Arrow column of equally long vectors as a matrix of doubles."""
    column = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return np.asarray(column.flatten(), dtype=np.float64).reshape(rows, -1)


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int,
            within: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` nearest rows of each query, ties to the smaller id, itself left out."""
    found = []
    for place, (query, own) in enumerate(zip(queries, query_ids)):
        distance = np.sqrt(((rows - query) ** 2).sum(axis=1))
        distance[row_ids == own] = np.inf
        limit = np.partition(distance, k - 1)[k - 1] if len(distance) > k else np.inf
        if within is not None:
            limit = min(limit, within[place])
        near = np.flatnonzero((distance <= limit) & np.isfinite(distance))
        near = near[np.lexsort((row_ids[near], distance[near]))][:k]
        found.append((np.full(len(near), own), row_ids[near], distance[near]))
    return found


def as_batch(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> dict[str, pa.Array]:
    one, two, three = (np.concatenate([f[i] for f in found]) if found else np.array([]) for i in range(3))
    return {"query_id": pa.array(one.astype(np.int64)), "vec_id": pa.array(two.astype(np.int64)),
            "score": pa.array(three.astype(np.float64))}


def usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and not all of them zero."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def orderings(rows: DataFrame, count: int, seed: int) -> DataFrame:
    """Every row once per ordering, with its key on that ordering's curve."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = matrix(batch.column("vector"), batch.num_rows)
            unit = values / np.linalg.norm(values, axis=1, keepdims=True)
            for ordering in range(count):
                random = np.random.default_rng([seed, ordering])
                directions = np.linalg.qr(random.standard_normal((values.shape[1], min(DIMENSIONS, values.shape[1]))))[0]
                # Directions of unit vectors lie in [-1, 1]; the shift moves the grid's borders.
                places = (unit @ directions + 1 + random.random(directions.shape[1])) / 3
                keys = hilbert_keys(np.clip(places * (1 << BITS), 0, (1 << BITS) - 1).astype(np.uint64), BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(batch.num_rows, ordering, dtype=np.int32)), pa.array(keys), *batch.columns],
                    names=["ordering", "curve", *batch.schema.names])

    return rows.mapInArrow(keyed, "ordering int, curve long, vec_id long, is_query boolean, vector array<double>")


def window_candidates(ordered: DataFrame, k: int, window_rows: int) -> DataFrame:
    """The nearest rows of each query among the window of its place and the ones before and after."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []

        def search(at: int) -> pa.RecordBatch:
            ordering, ids, asked, vectors = recent[at]
            near = [w for w in recent[max(0, at - 1):at + 2] if w[0] == ordering]
            return pa.RecordBatch.from_pydict(as_batch(nearest(
                vectors[asked], ids[asked], np.concatenate([w[3] for w in near]), np.concatenate([w[1] for w in near]), k)))

        for batch in batches:
            kinds = batch.column("ordering").to_numpy()
            borders = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), batch.num_rows]
            for begin, end in zip(borders, borders[1:]):
                for start in range(begin, end, window_rows):
                    part = batch.slice(start, min(window_rows, end - start))
                    recent.append((int(kinds[start]), part.column("vec_id").to_numpy(),
                                   part.column("is_query").to_numpy(zero_copy_only=False), matrix(part.column("vector"), part.num_rows)))
                    if len(recent) > 1:
                        yield search(len(recent) - 2)
                    del recent[:-2]
        if recent:
            yield search(len(recent) - 1)

    return ordered.mapInArrow(searched, FOUND)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest distinct rows of each query with their rank."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def along_curve(rows: DataFrame, block_rows: int, seed: int) -> DataFrame:
    """``rows`` with their ``place`` on the first curve and the ``block`` of at most ``block_rows`` neighbours there."""
    ordered = orderings(rows, 1, seed).repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id")
    # The id holds the partition above its lowest 33 bits and the row's number in it below.
    numbered = settled(ordered.select("vec_id", "is_query", "vector", F.monotonically_increasing_id().alias("id"))
                       .withColumn("part", F.shiftright("id", 33)))
    # One row per partition, so that blocks are full however many partitions there are.
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = numbered.groupBy("part").agg(F.count("*").alias("rows")).select("part", before.alias("before"))
    place = F.col("before") + F.col("id").bitwiseAND((1 << 33) - 1)
    return (numbered.join(starts, "part").select("vec_id", "is_query", "vector", place.alias("place"))
            .withColumn("block", F.call_function("div", F.col("place"), F.lit(block_rows))))


def reachable(queries: np.ndarray, reach: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each ball, which queries could have a row in it no farther away than their reach.

    No row of a ball is nearer than its centre less its radius. The margin covers rounding.
    """
    found = np.empty((len(centres), len(queries)), dtype=bool)
    for place, (centre, radius) in enumerate(zip(centres, radii)):
        away = np.sqrt(((queries - centre) ** 2).sum(axis=1))
        found[place] = away * (1 - 1e-9) <= (reach + radius) * (1 + 1e-9) + 1e-9 * np.abs(centre).max()
    return found


def stretches(rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretch of the curve that each row lies in, and the centres and radii of the balls around them."""
    stretch = np.unique(places // STRETCH, return_inverse=True)[1]
    parts = [rows[stretch == i] for i in range(stretch.max() + 1)]
    centres = np.array([part.mean(axis=0) for part in parts])
    return stretch, centres, np.array([np.sqrt(((part - c) ** 2).sum(axis=1)).max() for part, c in zip(parts, centres)])


def blocks_to_compare(queries: DataFrame, rows: DataFrame, block_rows: int) -> DataFrame:
    """(query_block, row_block) where a row may be nearer to some query than the last one found for it.

    ``queries`` are (block, vector, reach), ``rows`` (block, place, vector). Each stretch of rows
    counts as the ball around it; the balls are dealt into slices of about ``block_rows``.
    """

    def enclosed(block: pa.Table) -> pa.Table:
        _, centres, radii = stretches(matrix(block["vector"], block.num_rows), block["place"].to_numpy())
        return pa.table({"row_block": pa.array([block["block"][0].as_py()] * len(radii)), "centre": pa.array(centres.tolist()), "radius": radii})

    def near(asked: pa.Table, balls: pa.Table) -> pa.Table:
        if not asked.num_rows or not balls.num_rows:
            return pa.table({"query_block": pa.array([], pa.int64()), "row_block": pa.array([], pa.int64())})
        hit = reachable(matrix(asked["vector"], asked.num_rows), asked["reach"].to_numpy(),
                        matrix(balls["centre"], balls.num_rows), balls["radius"].to_numpy()).any(axis=1)
        wanted = balls["row_block"].filter(pa.array(hit)).unique()
        return pa.table({"query_block": pa.array(np.full(len(wanted), asked["block"][0].as_py())), "row_block": wanted})

    balls = settled(rows.groupBy("block").applyInArrow(enclosed, "row_block long, centre array<double>, radius double"))
    slices = F.lit(max(1, -(-balls.count() // block_rows)))
    blocks = queries.select(F.col("block").alias("query_block")).distinct()
    asked = queries.withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    # Every block of queries against all balls: one row stands for a whole stretch.
    there = balls.withColumn("slice", F.pmod(F.xxhash64("row_block"), slices).cast("int")).crossJoin(blocks)
    return (asked.groupBy("block", "slice").cogroup(there.groupBy("query_block", "slice"))
            .applyInArrow(near, "query_block long, row_block long"))


def closer_rows(rows: DataFrame, found: DataFrame, k: int, block_rows: int, seed: int) -> DataFrame:
    """All rows at most as far from a query as the last one found so far, at most ``k`` from each block of rows.

    Queries and rows lie in blocks along the curve. Only blocks that can hold such a row
    are compared, every pair of them as one bounded piece of work.
    """
    reach = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.max("score")).otherwise(float("inf")).alias("reach"))
    there = along_curve(rows, block_rows, seed)
    queries = settled(along_curve(rows.where("is_query"), block_rows, seed)
                      .join(reach, F.col("vec_id") == F.col("query_id"), "left")
                      .select("block", "vec_id", "vector", F.coalesce("reach", F.lit(float("inf"))).alias("reach")))
    pairs = settled(blocks_to_compare(queries, there, block_rows))

    def compared(asked: pa.Table, there: pa.Table) -> pa.Table:
        if not asked.num_rows or not there.num_rows:
            return pa.table(as_batch([]))
        vectors, limits = matrix(asked["vector"], asked.num_rows), asked["reach"].to_numpy()
        block, ids, own = matrix(there["row_vector"], there.num_rows), there["row_id"].to_numpy(), asked["vec_id"].to_numpy()
        stretch, centres, radii = stretches(block, there["place"].to_numpy())
        found = []
        for query, near in enumerate(reachable(vectors, limits, centres, radii).T):
            if near.any():
                one, rows_near = slice(query, query + 1), near[stretch]
                found += nearest(vectors[one], own[one], block[rows_near], ids[rows_near], k, limits[one])
        return pa.table(as_batch(found))

    both = ["query_block", "row_block"]
    asked = queries.withColumnRenamed("block", "query_block").join(pairs, "query_block")
    met = (there.select(F.col("block").alias("row_block"), "place", F.col("vec_id").alias("row_id"), F.col("vector").alias("row_vector"))
           .join(pairs, "row_block"))
    return asked.groupBy(*both).cogroup(met.groupBy(*both)).applyInArrow(compared, FOUND)


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10,
                       curves: int = 4, window_rows: int = 512, exact: bool = True, block_rows: int = 4096,
                       seed: int = 7) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of each query by Euclidean distance.

    Vectors that are null, zero or hold null or non-finite components take no
    part; the others must be equally long. Equal distances rank by the smaller
    key. Keys must be unique. With ``exact`` the lists are complete; without it
    they hold what the curves find, enough for vectors that lie close to few
    dimensions.
    """
    rows = settled(vectors.where(F.col(key).isNotNull() & usable(F.col(vector)))
                   .select(F.col(key).cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
                           F.col(vector).cast("array<double>").alias("vector")))
    ordered = orderings(rows, curves, seed).repartitionByRange("ordering", "curve").sortWithinPartitions("ordering", "curve")
    found = settled(best(window_candidates(ordered, k, window_rows), k).drop("rank"))
    if exact:
        found = found.union(closer_rows(rows, found, k, block_rows, seed))
    return best(found, k).select("query_id", "rank", "vec_id", "score")
