"""Bounded samples of labelled texts for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(rows: DataFrame, label: str, key: str = "doc_id", text: str = "text",
                   per_label: int = 600, max_chars: int = 20_000) -> dict[object, list[str]]:
    """At most ``per_label`` texts of each label value, in a fixed pseudo-random order.

    Rows are ranked by a hash of their key on the narrow columns only (Spark cuts
    each task's rows to the limit before the shuffle); the chosen keys, at most
    ``per_label`` per label, then pick the texts. Texts over ``max_chars``
    characters are not used to learn. Rows with a null key, label or text are
    skipped and a repeated key counts once. The label must be a class: a column
    of few values.
    """
    known = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(text).isNotNull())
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    chosen = (known.select(F.col(key).alias("key"), F.col(label).alias("label"))
              .withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_label).select("key").distinct())
    texts = (known.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(text).alias("text"))
             .where(F.length("text") <= max_chars)
             .join(F.broadcast(chosen), "key", "left_semi")
             .dropDuplicates(["key"]))
    out: dict[object, list[str]] = {}
    for row in sorted(texts.collect(), key=lambda r: (str(r["label"]), hash_order(r["key"]), str(r["key"]))):
        out.setdefault(row["label"], []).append(row["text"])
    return out


def hash_order(key: object) -> int:
    """A fixed pseudo-random place for a key, the same in every process."""
    import zlib

    return zlib.crc32(str(key).encode())


def bucket_of(key: str, buckets: int):
    """CRC-32 of the key written as text, modulo ``buckets``; a null key has no bucket."""
    return F.crc32(F.col(key).cast("string")) % buckets
