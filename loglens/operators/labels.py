"""Stream labels: attaching label maps and matching streams against selectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def attach_labels(entries: DataFrame, streams: DataFrame) -> DataFrame:
    """Left-join each entry to its stream's ``labels`` map (null for unknown streams)."""
    dim = streams.select("stream_id", "labels")
    return entries.join(dim, "stream_id", "left")


def label_value(entries: DataFrame, streams: DataFrame, name: str, alias: str) -> DataFrame:
    """Entries with column ``alias`` = value of label ``name`` of their stream.

    Only (stream_id, value) goes into the join, so the broadcast side stays one
    string per stream; the name is case-sensitive and the value is as stored.
    """
    dim = streams.select("stream_id", F.element_at("labels", F.lit(name)).alias(alias))
    return entries.join(dim, "stream_id", "left")


def streams_with_pairs(streams: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """``stream_id`` of streams whose labels hold every pair exactly."""
    if not pairs:
        raise ValueError("a label selection needs at least one name/value pair")
    cond = F.lit(True)
    for name, value in pairs.items():
        cond = cond & F.coalesce(F.element_at("labels", F.lit(name)) == F.lit(value), F.lit(False))
    return streams.where(cond).select("stream_id")


def selector_matches(queries: DataFrame, streams: DataFrame) -> DataFrame:
    """(query_id, stream_id) for every stream that satisfies a query's matchers.

    ``queries`` has ``query_id`` and ``matchers`` (array of name/value structs,
    null for non-selectors). Both sides are exploded to single label pairs and
    equi-joined on (name, value); a stream matches when it holds every distinct
    pair of the query. No query is paired with every stream.
    """
    q = (queries.where(F.col("matchers").isNotNull() & (F.size("matchers") > 0))
         .select("query_id", F.array_distinct("matchers").alias("m"))
         .select("query_id", F.size("m").alias("needed"), F.explode("m").alias("p"))
         .select("query_id", "needed", F.col("p.name").alias("name"), F.col("p.value").alias("value")))
    s = streams.select("stream_id", F.explode("labels").alias("name", "value"))
    return (q.join(s, ["name", "value"])
            .groupBy("query_id", "stream_id", "needed")
            .agg(F.count(F.lit(1)).alias("held"))
            .where(F.col("held") == F.col("needed"))
            .select("query_id", "stream_id"))
