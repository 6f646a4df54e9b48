"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .settle import settled


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; ``root`` is the smallest node it can reach.

    ``links`` has two columns of one orderable type. Large-star and small-star
    steps alternate: each hangs a node's neighbours on the smallest node next to
    it, until every link leads to a root. The number of rounds grows with the
    logarithm of the longest path; each is settled in the checkpoint folder.
    """
    one, two = links.columns
    edges = settled(links.where(F.col(one) != F.col(two))
                    .select(F.greatest(one, two).alias("node"), F.least(one, two).alias("root")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("root"), F.col("node")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = (both.where(F.col("root") > F.col("node")).join(least, "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        smallest = large.groupBy("node").agg(F.min("root").alias("least"))
        edges = settled(large.join(smallest, "node")
                        .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                                  F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e"))
                        .select("e.*").where(F.col("node") != F.col("root")).distinct())
        # Equal counts and sums of hashes twice in a row: no link moved.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 31))).first()
        if now == state:
            return edges
        state = now
