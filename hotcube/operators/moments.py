"""Global moments of a count cube: count, sum, sum of squares, mean and
population deviation, in three flavours.

* **standard** -- over every cell of the grid, empty cells as 0, in doubles;
* **fitted** -- over occupied cells only, with truncating integer division
  for the mean and the mean square;
* **real** -- over occupied cells only, in doubles.

Sums of squares are accumulated as ``decimal(38, 0)``: a hub cell holding
billions of points squares past the range of a long.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.grid import STANDARD_GRID, Grid
from hotcube.operators.cells import clip_to_grid

WIDE = "decimal(38,0)"


def _sums(cube: DataFrame) -> list[Column]:
    v = F.col("v")
    return [F.count(F.lit(1)).cast("long").alias("cells"),
            F.coalesce(F.sum(v), F.lit(0)).cast("long").alias("total"),
            F.coalesce(F.sum(v.cast(WIDE) * v.cast(WIDE)), F.lit(0).cast(WIDE)).alias("total_sq_wide")]


def cube_sums(cube: DataFrame) -> DataFrame:
    """One row ``cells, total, total_sq_wide`` of the cube."""
    return cube.agg(*_sums(cube))


@dataclass(frozen=True)
class Moments:
    """Global moments as plain numbers, computed by Spark and fetched once
    (one row) so that scores use them as literals."""

    cells: int
    total: int
    total_sq: int
    mean: float | None
    sd: float | None


def standard_moments(cube: DataFrame, grid: Grid = STANDARD_GRID) -> Moments:
    """Moments over all ``grid`` cells (the cube clipped to the grid)."""
    mean, sd = standard_mean_sd(F.col("total"), F.col("total_sq_wide"), grid.n_cells)
    row = cube_sums(clip_to_grid(cube, grid)).select("*", mean.alias("mean"), sd.alias("sd")).first()
    return Moments(grid.n_cells, row["total"], int(row["total_sq_wide"]), row["mean"], row["sd"])


def fitted_moments_values(cube: DataFrame) -> Moments | None:
    """The fitted job's moments: ``mean`` is ``m`` (truncated) and ``sd`` is ``s``."""
    m, _, sd = fitted_moments(F.col("cells"), F.col("total"), F.col("total_sq_wide"))
    row = cube_sums(cube).where(F.col("cells") > 0).select("*", m.alias("m"), sd.alias("s")).first()
    if row is None:
        return None
    return Moments(row["cells"], row["total"], int(row["total_sq_wide"]), row["m"], row["s"])


def standard_mean_sd(total: Column, total_sq: Column, n: int) -> tuple[Column, Column]:
    """Mean and population deviation over ``n`` cells, in doubles.

    A variance at or below zero (constant counts, or rounding just under
    zero) gives deviation 0.
    """
    mean = total.cast("double") / F.lit(float(n))
    var = total_sq.cast("double") / F.lit(float(n)) - mean * mean
    sd = F.when(var > 0, F.sqrt(var)).otherwise(F.lit(0.0))
    return mean, sd


def global_moments_standard(cube: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """One row ``n, total, total_sq, mean, sd`` over all ``grid`` cells."""
    s = clip_to_grid(cube, grid).agg(*_sums(cube))
    mean, sd = standard_mean_sd(F.col("total"), F.col("total_sq_wide"), grid.n_cells)
    return s.select(F.lit(grid.n_cells).cast("long").alias("n"), "total",
                    F.col("total_sq_wide").cast("long").alias("total_sq"),
                    mean.alias("mean"), sd.alias("sd"))


def global_moments_real(cube: DataFrame) -> DataFrame:
    """One row ``n, total, total_sq, mean, sd`` over occupied cells, in doubles;
    mean and sd are null when the cube is empty."""
    s = cube.agg(*_sums(cube))
    n = F.col("cells").cast("double")
    mean = F.when(F.col("cells") > 0, F.col("total").cast("double") / n)
    var = F.col("total_sq_wide").cast("double") / n - mean * mean
    sd = F.when(F.col("cells") > 0, F.sqrt(F.greatest(var, F.lit(0.0))))
    return s.select(F.col("cells").alias("n"), "total",
                    F.col("total_sq_wide").cast("long").alias("total_sq"),
                    mean.alias("mean"), sd.alias("sd"))


def wide_div(a: Column, b: Column) -> Column:
    """Exact truncating division of two ``decimal(38, 0)`` columns, as another.

    The remainder is taken off first, so the decimal quotient is a whole
    number and no rounding of the fraction can carry into it.
    """
    return ((a - a % b) / b).cast(WIDE)


def fitted_moments(cells: Column, total: Column, total_sq: Column) -> tuple[Column, Column, Column]:
    """``(m, sq_div_n, s)`` with truncating integer division:
    ``m = total div n``, ``sq_div_n = total_sq div n``,
    ``s = sqrt(sq_div_n - m^2)``."""
    n_wide = cells.cast(WIDE)
    m = F.when(cells > 0, wide_div(total.cast(WIDE), n_wide)).cast("long")
    sq = F.when(cells > 0, wide_div(total_sq.cast(WIDE), n_wide))
    s = F.sqrt((sq - m.cast(WIDE) * m.cast(WIDE)).cast("double"))
    return m, sq, s


def global_moments_fitted(cube: DataFrame) -> DataFrame:
    """One row ``n, total, total_sq, m, sq_div_n, s`` over occupied cells;
    no row when the cube is empty."""
    s = cube.agg(*_sums(cube)).where(F.col("cells") > 0)
    m, sq, sd = fitted_moments(F.col("cells"), F.col("total"), F.col("total_sq_wide"))
    return s.select(F.col("cells").alias("n"), "total",
                    F.col("total_sq_wide").cast("long").alias("total_sq"),
                    m.alias("m"), sq.cast("long").alias("sq_div_n"), sd.alias("s"))
