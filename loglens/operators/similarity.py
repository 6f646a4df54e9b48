"""Near-duplicate sets by MinHash with banding, then exact Jaccard on candidates.

Each set member gets ``bands * rows`` seeded 64-bit hashes; a set's signature
is the per-seed minimum, a plain aggregation that combines map-side. Sets
sharing all ``rows`` minima of some band become candidate pairs (an equi-join
on band and band hash); a pair with Jaccard J is a candidate with probability
1 - (1 - J^rows)^bands. Most candidates are unlike all the same, so each set also
carries a short sketch that bounds from above how much two sets can share; only
the pairs that it can't rule out are scored, exactly, from their members.
Equal sets are found first by a 128-bit digest and compared once, through the
smallest key among them; only the result spells out their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 64-bit words of a set's sketch.
SKETCH_WORDS = 16


def minhash_signatures(members: DataFrame, key: str, item: str, bands: int, rows: int) -> DataFrame:
    """key, band, sig: one band hash per set and band."""
    n = bands * rows
    hashed = members.select(key, *[F.xxhash64(F.lit(i), item).alias(f"h{i}") for i in range(n)])
    mins = hashed.groupBy(key).agg(*[F.min(f"h{i}").alias(f"m{i}") for i in range(n)])
    per_band = [F.struct(F.lit(b).alias("band"),
                         F.xxhash64(*[F.col(f"m{b * rows + r}") for r in range(rows)]).alias("sig"))
                for b in range(bands)]
    return mins.select(key, F.explode(F.array(*per_band)).alias("s")).select(
        key, F.col("s.band").alias("band"), F.col("s.sig").alias("sig"))


def parity_sketch(item: str) -> Column:
    """An aggregate: for each of the sketch's bits, whether an odd number of items fall on it.

    An item that only one of two sets holds flips one bit, so the sets differ in at
    least as many items as their sketches differ in bits.
    """
    place = F.pmod(F.xxhash64(F.lit(3), item), F.lit(64 * SKETCH_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)).cast("int"))
    word = F.floor(place / 64)
    return F.array(*[F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("bigint"))) for i in range(SKETCH_WORDS)])


def equal_sets(members: DataFrame, key: str, item: str) -> DataFrame:
    """key, rep, n, sketch: the smallest key with the same members, the set's size and its sketch."""
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), item)).alias(f"d{seed}") for seed in (1, 2)]
    sets = members.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *digest, parity_sketch(item).alias("sketch"))
    same = ["n", "d1", "d2"]
    return sets.join(sets.groupBy(*same).agg(F.min(key).alias("rep")), same).select(key, "rep", "n", "sketch")


def candidate_pairs(sigs: DataFrame, reps: DataFrame, key: str, min_jaccard: float) -> DataFrame:
    """Pairs a < b that share a band and, by size and sketch, may reach ``min_jaccard``."""
    signed = sigs.join(reps, key)
    side = lambda x: signed.select("band", "sig", F.col(key).alias(x), F.col("n").alias(f"n{x}"),
                                   *[F.col("sketch")[i].alias(f"{x}{i}") for i in range(SKETCH_WORDS)])
    differ = sum((F.bit_count(F.col(f"a{i}").bitwiseXOR(F.col(f"b{i}"))) for i in range(1, SKETCH_WORDS)),
                 F.bit_count(F.col("a0").bitwiseXOR(F.col("b0"))))
    differ = F.greatest(differ, F.abs(F.col("na") - F.col("nb")))
    both = F.col("na") + F.col("nb")
    # With d items in one set only, the sets share (both - d) / 2 of (both + d) / 2.
    return (side("a").join(side("b"), ["band", "sig"]).where(F.col("a") < F.col("b"))
            .where((both - differ) / (both + differ) >= F.lit(min_jaccard)).select("a", "b").distinct())


def similar_pairs(members: DataFrame, key: str, item: str, min_jaccard: float,
                  bands: int = 12, rows: int = 5) -> DataFrame:
    """Pairs a < b of sets with exact Jaccard >= ``min_jaccard`` among the candidates.

    ``members`` holds one row per (key, item), duplicates removed. Sets with the
    same members are always found.
    """
    sets = equal_sets(members, key, item).checkpoint()
    reps = sets.where(F.col(key) == F.col("rep")).select(key, "n", "sketch")
    distinct = members.join(reps.select(key), key, "left_semi")
    sigs = minhash_signatures(distinct, key, item, bands, rows)
    cand = candidate_pairs(sigs, reps, key, min_jaccard)
    left = distinct.select(F.col(key).alias("a"), item).join(cand, "a")
    both = left.join(distinct.select(F.col(key).alias("b"), item), ["b", item])
    inter = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("inter"))
    scored = (inter.join(reps.select(F.col(key).alias("a"), F.col("n").alias("na")), "a")
              .join(reps.select(F.col(key).alias("b"), F.col("n").alias("nb")), "b"))
    jac = F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))
    close = scored.select("a", "b", jac.alias("jaccard")).where(F.col("jaccard") >= F.lit(min_jaccard))

    one = sets.select(F.col("rep").alias("a"), F.col(key).alias("x"))
    other = sets.select(F.col("rep").alias("b"), F.col(key).alias("y"))
    apart = close.join(one, "a").join(other, "b").select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "jaccard")
    equal = one.join(other, F.col("a") == F.col("b")).where(F.col("x") < F.col("y")).select(
        F.col("x").alias("a"), F.col("y").alias("b"), F.lit(1.0).alias("jaccard"))
    return apart.unionByName(equal)
