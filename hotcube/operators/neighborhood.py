"""3 x 3 x 3 space-time neighbourhoods: listing them, sizing them, summing
counts over them.

Sums are computed by *scatter*: every occupied cell sends its count to the
cells whose neighbourhood it belongs to, and one aggregate adds up what each
cell received. That is one expansion (27 rows per occupied cell, never per
point) and one shuffle with map-side combining, with no join. The same
aggregate also carries each cell's own count, so no join is needed to put
``v`` and ``local_sum`` side by side.

Two neighbourhood rules exist:

* **standard** -- every cell within one step on each axis, clipped at the
  six faces of the grid;
* **fitted** -- edge rules on a grid fitted to the data:
  drop ``dx = -1`` when ``(x, y) = (0, 0)`` or when ``y > 0`` and
  ``x * ny + y < xc``; drop ``dy = -1`` when ``y = 0``; drop offsets that
  leave days 0..nt-1. Offsets that reach padding or leave the grid still
  count in the size and add nothing to the sum. The rule depends on the
  receiving cell, so scatter checks it at the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.grid import STANDARD_GRID, Grid
from hotcube.operators.cells import CUBE_KEYS, clip_to_grid, dense_cells

OFFSETS = [(dx, dy, dt) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dt in (-1, 0, 1)]


# The 9 offsets within one time step, for purely spatial neighbourhoods.
SPATIAL_OFFSETS = [o for o in OFFSETS if o[2] == 0]


def offsets(offs: Sequence[tuple[int, int, int]] = tuple(OFFSETS)) -> Column:
    """Offsets as a literal array of ``struct<dx, dy, dt>`` (all 27 by default).

    Written as one SQL literal so the array is built in a single call
    rather than one call per element.
    """
    items = ", ".join(f"named_struct('dx', {dx}L, 'dy', {dy}L, 'dt', {dt}L)" for dx, dy, dt in offs)
    return F.expr(f"array({items})")


def _axis_width(i: Column, n: int | Column) -> Column:
    n = n if isinstance(n, Column) else F.lit(int(n))
    return (F.lit(3) - F.when(i == 0, 1).otherwise(0)
            - F.when(i == n - 1, 1).otherwise(0)).cast("long")


def standard_size(x: Column, y: Column, t: Column, grid: Grid = STANDARD_GRID) -> Column:
    """Neighbourhood size W in ``grid``: 27 inside, fewer on faces, edges, corners."""
    return _axis_width(x, grid.nx) * _axis_width(y, grid.ny) * _axis_width(t, grid.nt)


def _fitted_drops_west(x: Column, y: Column, xc: int, ny: int) -> Column:
    return ((x == 0) & (y == 0)) | ((y > 0) & (x * F.lit(ny) + y < F.lit(xc)))


def fitted_keep(x: Column, y: Column, t: Column, dx: Column, dy: Column, dt: Column,
                xc: int, ny: int, nt: int) -> Column:
    """True when the fitted rule keeps offset ``(dx, dy, dt)`` of cell ``(x, y, t)``."""
    west_ok = ~((dx == -1) & _fitted_drops_west(x, y, xc, ny))
    south_ok = ~((dy == -1) & (y == 0))
    day_ok = (t + dt).between(0, nt - 1)
    return west_ok & south_ok & day_ok


def fitted_size(x: Column, y: Column, t: Column, xc: int, ny: int, nt: int) -> Column:
    """Neighbourhood size W under the fitted rule (per-axis widths multiply)."""
    wx = F.when(_fitted_drops_west(x, y, xc, ny), 2).otherwise(3)
    wy = F.when(y == 0, 2).otherwise(3)
    wt = (F.when(t - 1 >= 0, 1).otherwise(0) + F.when(t.between(0, nt - 1), 1).otherwise(0)
          + F.when(t + 1 <= nt - 1, 1).otherwise(0))
    return (wx * wy * wt).cast("long")


def _expand(cube: DataFrame, offs=tuple(OFFSETS), extra: Sequence[str] = ()) -> DataFrame:
    """Each cube row once per offset: ``*extra, x, y, t, v, dx, dy, dt``."""
    return cube.select(*extra, *CUBE_KEYS, "v", F.inline(offsets(offs)))


def neighbors_standard(cube: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """``x, y, t, x2, y2, t2`` for each in-grid cube cell and each grid cell
    within one step of it, itself included."""
    e = _expand(clip_to_grid(cube, grid))
    pairs = e.select(*CUBE_KEYS, (F.col("x") + F.col("dx")).alias("x2"),
                     (F.col("y") + F.col("dy")).alias("y2"),
                     (F.col("t") + F.col("dt")).alias("t2"))
    return pairs.where(F.col("x2").between(0, grid.nx - 1) & F.col("y2").between(0, grid.ny - 1)
                       & F.col("t2").between(0, grid.nt - 1))


def neighbors_fitted(cube: DataFrame, xc: int, ny: int, nt: int = 31) -> DataFrame:
    """``x, y, t, x2, y2, t2`` for each cube cell and each offset the fitted
    rule keeps; targets may lie in padding or off the grid."""
    e = _expand(cube)
    keep = fitted_keep(F.col("x"), F.col("y"), F.col("t"), F.col("dx"), F.col("dy"), F.col("dt"),
                       xc, ny, nt)
    return e.where(keep).select(*CUBE_KEYS, (F.col("x") + F.col("dx")).alias("x2"),
                                (F.col("y") + F.col("dy")).alias("y2"),
                                (F.col("t") + F.col("dt")).alias("t2"))


def neighbor_count_standard(cube: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """``x, y, t, w`` for each in-grid cube cell; computed, not counted."""
    c = clip_to_grid(cube, grid)
    return c.select(*CUBE_KEYS, standard_size(F.col("x"), F.col("y"), F.col("t"), grid).alias("w"))


def neighbor_count_fitted(cube: DataFrame, xc: int, ny: int, nt: int = 31) -> DataFrame:
    """``x, y, t, w`` for each cube cell under the fitted rule."""
    return cube.select(*CUBE_KEYS, fitted_size(F.col("x"), F.col("y"), F.col("t"), xc, ny, nt).alias("w"))


def _scatter(cube: DataFrame, grid: Grid | None, offs=tuple(OFFSETS),
             extra: Sequence[str] = ()) -> DataFrame:
    """``*extra, x, y, t, contrib, own, occupied``: each cube cell's count
    sent to every cell within one step (targets outside ``grid`` dropped when
    it is given). ``own`` carries the cell's own count on the zero offset."""
    e = _expand(cube, offs, extra)
    zero = (F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dt") == 0)
    out = e.select(*extra, (F.col("x") + F.col("dx")).alias("x"),
                   (F.col("y") + F.col("dy")).alias("y"),
                   (F.col("t") + F.col("dt")).alias("t"),
                   F.col("v").alias("contrib"),
                   F.when(zero, F.col("v")).otherwise(F.lit(0)).cast("long").alias("own"),
                   F.when(zero, 1).otherwise(0).alias("occupied"))
    if grid is not None:
        out = clip_to_grid(out, grid)
    return out


def _sum_received(parts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return parts.groupBy(*extra, *CUBE_KEYS).agg(F.sum("contrib").cast("long").alias("local_sum"),
                                         F.sum("own").cast("long").alias("v"),
                                         F.max("occupied").alias("occupied"))


def scatter_sums_with_counts(cube: DataFrame, grid: Grid) -> DataFrame:
    """``x, y, t, v, local_sum`` for every in-grid cell with a non-empty
    neighbourhood, ``v`` being the cell's own count (0 when empty)."""
    return _sum_received(_scatter(cube, grid)).select(*CUBE_KEYS, "v", "local_sum")


def scatter_sum(cube: DataFrame, grid: Grid | None = None) -> DataFrame:
    """``x, y, t, local_sum`` for every cell that receives a count.

    With ``grid=None`` nothing is clipped: cells just outside the grid (such
    as ``x = -1``) are reported too and the sums add up to 27 times the
    cube's total. With a grid, targets outside it are dropped and each
    in-grid cell with a non-empty neighbourhood gets its neighbourhood sum.
    """
    return _sum_received(_scatter(cube, grid)).select(*CUBE_KEYS, "local_sum")


def neighborhood_sum_standard(cube: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """``x, y, t, v, local_sum`` for each in-grid cube cell."""
    sums = _sum_received(_scatter(clip_to_grid(cube, grid), grid))
    return sums.where(F.col("occupied") == 1).select(*CUBE_KEYS, "v", "local_sum")


def neighborhood_sum_fitted(cube: DataFrame, xc: int, ny: int, nt: int = 31) -> DataFrame:
    """``x, y, t, v, local_sum`` for each cube cell under the fitted rule.

    A source cell ``s`` reaches cell ``c = s - o`` through offset ``o`` only
    if ``c``'s rule keeps ``o``; the rule is checked at the target.
    """
    e = _expand(cube)
    cx, cy, ct = (F.col("x") - F.col("dx"), F.col("y") - F.col("dy"), F.col("t") - F.col("dt"))
    keep = fitted_keep(cx, cy, ct, F.col("dx"), F.col("dy"), F.col("dt"), xc, ny, nt)
    zero = (F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dt") == 0)
    sent = e.where(keep | zero).select(
        cx.alias("x"), cy.alias("y"), ct.alias("t"),
        F.when(keep, F.col("v")).otherwise(F.lit(0)).cast("long").alias("contrib"),
        F.when(zero, F.col("v")).otherwise(F.lit(0)).cast("long").alias("own"),
        F.when(zero, 1).otherwise(0).alias("occupied"))
    sums = _sum_received(sent)
    return sums.where(F.col("occupied") == 1).select(*CUBE_KEYS, "v", "local_sum")


# Largest grid whose neighbourhood sums are broadcast to the dense grid: the
# sums hold at most one row per grid cell, about 40 bytes each.
BROADCAST_MAX_CELLS = 250_000


def dense_neighborhood_sums(cube: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """``x, y, t, v, local_sum`` for **every** cell of ``grid``.

    The scatter sums (at most one row per grid cell) are looked up from the
    generated grid, empty neighbourhoods as 0. When the grid is small enough
    the sums are broadcast, a bound that holds whatever the input size;
    otherwise adaptive execution picks the join from their measured size.
    """
    spark = cube.sparkSession
    sums = scatter_sums_with_counts(clip_to_grid(cube, grid), grid)
    if grid.n_cells <= BROADCAST_MAX_CELLS:
        sums = F.broadcast(sums)
    dense = dense_cells(spark, grid).join(sums, CUBE_KEYS, "left")
    return dense.select(*CUBE_KEYS, F.coalesce("v", F.lit(0)).cast("long").alias("v"),
                        F.coalesce("local_sum", F.lit(0)).cast("long").alias("local_sum"))


def gather_sum(cube: DataFrame, pairs: DataFrame) -> DataFrame:
    """``x, y, t, local_sum`` by joining neighbour pairs to the cube.

    The textbook form (look each neighbour up, missing as 0); kept as an
    independent cross-check of the scatter forms. It shuffles both sides.
    """
    looked_up = cube.select(F.col("x").alias("x2"), F.col("y").alias("y2"),
                            F.col("t").alias("t2"), F.col("v").alias("v2"))
    joined = pairs.join(looked_up, ["x2", "y2", "t2"], "left")
    return joined.groupBy(*CUBE_KEYS).agg(F.sum(F.coalesce("v2", F.lit(0))).cast("long").alias("local_sum"))


def dense_spatial_sums(cube: DataFrame, grid: Grid, group: str) -> DataFrame:
    """``group, x, y, t, v, local_sum`` for every cell of every group's own
    ``nx x ny`` grid, with 3 x 3 neighbourhoods inside each group.

    Each group present in ``cube`` gets its own zero rows from a generator
    (no join against the grid), then one aggregate adds the scatter to them.
    """
    n_space = grid.nx * grid.ny
    zeros = (cube.select(group).distinct()
             .select(group, F.explode(F.sequence(F.lit(0), F.lit(n_space - 1))).alias("id"))
             .select(group, F.floor(F.col("id") / F.lit(grid.ny)).cast("long").alias("x"),
                     F.pmod(F.col("id"), F.lit(grid.ny)).cast("long").alias("y"),
                     F.lit(0).cast("long").alias("t"),
                     F.lit(0).cast("long").alias("contrib"), F.lit(0).cast("long").alias("own"),
                     F.lit(0).alias("occupied")))
    parts = _scatter(clip_to_grid(cube, grid), grid, SPATIAL_OFFSETS, [group]).unionByName(zeros)
    return _sum_received(parts, [group]).select(group, *CUBE_KEYS, "v", "local_sum")
