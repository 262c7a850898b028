"""The Getis-Ord Gi* hot-spot statistic with binary 3 x 3 x 3 weights.

With local sum ``L`` over a cell's neighbourhood of ``W`` cells, and ``n``
cells of mean ``m`` and population deviation ``S``::

    z = (L - m * W) / (S * sqrt((n * W - W^2) / (n - 1)))

(Ord and Getis, "Local Spatial Autocorrelation Statistics", Geographical
Analysis 27(4), 1995). A cell scores high when its neighbourhood holds far
more points than the average neighbourhood of its size.

Two profiles:

* **standard** -- ``n`` is every cell of the grid, moments in doubles, every
  cell scored, neighbourhoods clipped at the grid's faces;
* **fitted** -- a variant on a grid fitted to the data: ``n`` counts
  occupied cells only, the mean, the mean square and the term under the
  root are truncating integer divisions, only occupied cells are scored, and
  the neighbourhood follows the fitted edge rules.

``z`` is null wherever it is undefined (no spread, or ``n <= W``), so it
never ranks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.grid import STANDARD_GRID, Grid
from hotcube.operators import moments as mo
from hotcube.operators import neighborhood as nb
from hotcube.operators.cells import CUBE_KEYS, clip_to_grid
from hotcube.operators.fit import FittedGrid


def z_standard(local_sum: Column, w: Column, mean: Column, sd: Column, n: int) -> Column:
    """Gi* in doubles over ``n`` cells; null when ``sd = 0`` or ``n <= W``."""
    if n < 2:
        return F.lit(None).cast("double")
    num = local_sum - mean * w
    frac = (F.lit(n) * w - w * w).cast("double") / F.lit(float(n - 1))
    return F.when((sd > 0) & (frac > 0), num / (sd * F.sqrt(frac))).cast("double")


def getis_ord_standard(cube: DataFrame, grid: Grid = STANDARD_GRID,
                       moments: mo.Moments | None = None) -> DataFrame:
    """``x, y, t, v, local_sum, w, z`` for every cell of ``grid``.

    The moments are one small aggregate of the cube, fetched as one row and
    used as literals (or passed in when already known); the cube is then
    read once more by the scatter.
    Callers that built the cube from a large scan should materialize it.
    """
    cube = clip_to_grid(cube, grid)
    mom = moments if moments is not None else mo.standard_moments(cube, grid)
    dense = nb.dense_neighborhood_sums(cube, grid)
    w = nb.standard_size(F.col("x"), F.col("y"), F.col("t"), grid)
    z = z_standard(F.col("local_sum"), F.col("w"), F.lit(mom.mean), F.lit(mom.sd), grid.n_cells)
    return dense.withColumn("w", w).select(*CUBE_KEYS, "v", "local_sum", "w", z.alias("z"))


def _axis_widths(n: int) -> set[int]:
    """Neighbourhood widths that occur along an axis of ``n`` cells."""
    return {1} if n == 1 else {2} if n == 2 else {2, 3}


def best_empty_score(grid: Grid, mean: float, sd: float) -> float | None:
    """The highest z any cell with an empty neighbourhood (``L = 0``) can get.

    Such a cell's score depends only on its neighbourhood size ``W``, and
    only a handful of sizes occur, so this is computed on the driver. ``None``
    when no empty cell has a defined score.
    """
    n = grid.n_cells
    if n < 2 or not sd or sd <= 0:
        return None
    best = None
    for wx in _axis_widths(grid.nx):
        for wy in _axis_widths(grid.ny):
            for wt in _axis_widths(grid.nt):
                w = wx * wy * wt
                frac = float(n * w - w * w) / float(n - 1)
                if frac > 0:
                    z = (0 - mean * w) / (sd * math.sqrt(frac))
                    best = z if best is None else max(best, z)
    return best


def getis_ord_sparse(cube: DataFrame, grid: Grid, mom: mo.Moments) -> DataFrame:
    """``x, y, t, v, local_sum, w, z`` for the cells with a non-empty
    neighbourhood only: the scatter sums scored, no dense grid."""
    sums = nb.scatter_sums_with_counts(clip_to_grid(cube, grid), grid)
    w = nb.standard_size(F.col("x"), F.col("y"), F.col("t"), grid)
    z = z_standard(F.col("local_sum"), F.col("w"), F.lit(mom.mean), F.lit(mom.sd), grid.n_cells)
    return sums.withColumn("w", w).select(*CUBE_KEYS, "v", "local_sum", "w", z.alias("z"))


def z_fitted(local_sum: Column, w: Column, cells: Column, m: Column, s: Column) -> Column:
    """The fitted job's Gi*: ``r = (n * W - W^2) div (n - 1)``, then
    ``(L - m * W) / (s * sqrt(r))``; null when ``s = 0`` or ``r <= 0``."""
    r = F.when(cells > 1, mo.wide_div((cells * w - w * w).cast(mo.WIDE), (cells - 1).cast(mo.WIDE)).cast("long"))
    num = local_sum - m * w
    return F.when((s > 0) & (r > 0), num / (s * F.sqrt(r.cast("double")))).cast("double")


def getis_ord_fitted(cube: DataFrame, grid: FittedGrid) -> DataFrame:
    """``x, y, t, v, local_sum, w, z`` for every occupied cell of a fitted grid."""
    mom = mo.fitted_moments_values(cube)
    sums = nb.neighborhood_sum_fitted(cube, grid.xc, grid.ny, grid.nt)
    w = nb.fitted_size(F.col("x"), F.col("y"), F.col("t"), grid.xc, grid.ny, grid.nt)
    if mom is None:
        z = F.lit(None).cast("double")
    else:
        z = z_fitted(F.col("local_sum"), F.col("w"), F.lit(mom.cells), F.lit(mom.mean), F.lit(mom.sd))
    return sums.withColumn("w", w).select(*CUBE_KEYS, "v", "local_sum", "w", z.alias("z"))


def getis_ord_by_step(cube: DataFrame, grid: Grid, group: str) -> DataFrame:
    """Spatial Gi* scored separately for each value of ``group``.

    ``grid`` must have a single time step; each group (a day, say) is its
    own ``nx x ny`` grid with 3 x 3 neighbourhoods and its own moments.
    Per-group sums are one small aggregate joined back on the group key.
    Result ``group, x, y, t, v, local_sum, w, z`` for every cell of every group.
    """
    if grid.nt != 1:
        raise ValueError("per-step scoring needs a grid with one time step")
    n = grid.n_cells
    sums = cube.groupBy(group).agg(
        F.sum("v").cast("long").alias("total"),
        F.sum(F.col("v").cast(mo.WIDE) * F.col("v").cast(mo.WIDE)).alias("total_sq_wide"))
    mean, sd = mo.standard_mean_sd(F.col("total"), F.col("total_sq_wide"), n)
    dense = nb.dense_spatial_sums(cube, grid, group).join(sums, group)
    w = nb.standard_size(F.col("x"), F.col("y"), F.col("t"), grid)
    return (dense.withColumn("w", w)
            .withColumn("z", z_standard(F.col("local_sum"), F.col("w"), mean, sd, n))
            .select(group, *CUBE_KEYS, "v", "local_sum", "w", "z"))
