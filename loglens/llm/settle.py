"""Cutting lineage with tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, scratch_path


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the folder that ``spark.checkpoint.dir`` names.

    Later jobs read the copy, also after executors are lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Like ``settled``, as a Parquet table below the same folder: smaller for many rows."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """A settled table of narrow rows, broadcast when it has at most ``max_rows`` rows.

    A larger one is returned as it is and joined through a shuffle.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
