"""Per-split partial counts, as a distributed counting job's map side emits
them, merged into one count cube."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUBE_KEYS = ["x", "y", "t"]


def cube_from_tallies(tallies: DataFrame) -> DataFrame:
    """One row ``x, y, t, v`` per cell, summing the counts of distinct splits.

    A retried split emits its rows twice; exact repeat rows count once. The
    merge is two aggregates. The first removes repeats and is keyed by split
    and cell, so one hot cell (listed by every split) is spread over all
    tasks by its split ids. The second sums per cell and is combined before
    its shuffle, so each task sends at most one row per cell. No task ever
    receives a hot cell's raw rows.
    """
    distinct_rows = tallies.select("split_id", *CUBE_KEYS, "v").distinct()
    return distinct_rows.groupBy(*CUBE_KEYS).agg(F.sum("v").cast("long").alias("v"))
