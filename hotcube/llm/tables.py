"""Intermediate tables: written once to the shared folder, then read as often
as needed, so that a lost executor costs a re-read and not a recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.session import scratch_path

#: Tables of at most this many rows, of a few numbers each, are broadcast.
BROADCAST_ROWS = 500_000


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Mark a saved, narrow table for broadcast if its counted rows are few;
    otherwise leave the join to shuffle both sides."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
