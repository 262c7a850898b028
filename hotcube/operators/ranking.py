"""Top-k selections without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str, k: int = 50, ties: Sequence[str] = ("x", "y", "t")) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``ties``
    ascending, with ``rank`` 1..k. Null and NaN values never rank.

    ``orderBy(...).limit(k)`` plans as a per-task top-k plus one merge of
    at most ``k`` rows per task; the rank is numbered on those ``k`` rows.
    """
    ranked = F.when(~F.isnan(F.col(by).cast("double")), F.col(by))
    order = [ranked.desc_nulls_last(), *[F.asc(c) for c in ties]]
    # Nulls and NaN sort last, so they only reach the first k when fewer than k real
    # values exist; dropping them after the limit keeps the (possibly costly)
    # score expression from being evaluated again in a pushed-down filter.
    best = df.orderBy(*order).limit(k)
    best = best.where(F.col(by).isNotNull() & ~F.isnan(F.col(by).cast("double")))
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_per_group(df: DataFrame, group: Sequence[str], by: str, k: int = 50,
                    ties: Sequence[str] = ("x", "y")) -> DataFrame:
    """The ``k`` best rows of each group with their ``rank``.

    A ``row_number() <= k`` filter is planned with a per-task group limit
    before the shuffle, so each task ships at most ``k`` rows per group.
    """
    order = Window.partitionBy(*group).orderBy(F.desc(by), *[F.asc(c) for c in ties])
    ranked = df.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= k)


def busiest_cell(cube: DataFrame) -> DataFrame:
    """``x, y, t, v`` of the cell with the largest count; ties go to the
    smallest ``x``, then ``y``, then ``t``. No row for an empty cube."""
    return (cube.orderBy(F.desc("v"), "x", "y", "t").limit(1)
            .select("x", "y", "t", "v"))
