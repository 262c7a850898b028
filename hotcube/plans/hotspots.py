"""End-to-end hot-spot analyses over point events ``ts, lon, lat``.

The shape of every plan here:

1. one scan of the points, with the envelope as pushed-down filters and
   only the three needed columns read;
2. binning as column arithmetic inside whole-stage codegen;
3. a partial-then-final count per cell: the one shuffle that sees input
   volume, and it carries at most one row per cell per task;
4. the cube (bounded by the grid) written to the checkpoint folder, so the
   scan never runs twice and a lost executor never forces a re-scan;
5. neighbourhood sums, moments and scores over the small cube;
6. a top-k that never sorts the whole grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotcube.functions import labels, timesteps
from hotcube.grid import SIGNIFICANT_Z, STANDARD_GRID, STUDY_ENVELOPE, TOP_K, Envelope, Grid
from hotcube.operators import fit as ft
from hotcube.operators import moments as mo
from hotcube.operators.cells import assign_cells, clip_to_grid, count_by_cell
from hotcube.operators.envelope import filter_envelope
from hotcube.operators.getis_ord import (best_empty_score, getis_ord_fitted, getis_ord_sparse,
                                         getis_ord_standard)
from hotcube.operators.ranking import top_k
from hotcube.session import materialize

RANKED_SCHEMA = T.StructType([
    T.StructField("rank", T.LongType()), T.StructField("lat_cell", T.LongType()),
    T.StructField("lon_cell", T.LongType()), T.StructField("t", T.LongType()),
    T.StructField("z", T.DoubleType())])
FITTED_RANKED_SCHEMA = T.StructType([
    T.StructField("rank", T.LongType()), T.StructField("x", T.LongType()),
    T.StructField("y", T.LongType()), T.StructField("lat_cell", T.LongType()),
    T.StructField("lon_cell", T.LongType()), T.StructField("t", T.LongType()),
    T.StructField("z", T.DoubleType())])


def standard_cells(points: DataFrame, grid: Grid = STANDARD_GRID, env: Envelope = STUDY_ENVELOPE,
                   step: str = "day", start: dt.date | str | None = None) -> DataFrame:
    """Points inside ``env`` with ``x, y, t`` on ``grid`` (exact rule).

    Steps counted from a start date can fall outside the grid; those points
    are dropped rather than folded in.
    """
    cells = assign_cells(filter_envelope(points, env), grid, "exact", step, start)
    if step == "start":
        cells = cells.where(F.col("t").between(0, grid.nt - 1))
    return cells


def standard_cube(points: DataFrame, grid: Grid = STANDARD_GRID, env: Envelope = STUDY_ENVELOPE,
                  step: str = "day", start: dt.date | str | None = None) -> DataFrame:
    """The count cube ``x, y, t, v`` of ``points`` on ``grid``."""
    return count_by_cell(standard_cells(points, grid, env, step, start))


def rank_standard(scored: DataFrame, grid: Grid = STANDARD_GRID, k: int = TOP_K) -> DataFrame:
    """Top ``k`` scored cells as ``rank, lat_cell, lon_cell, t, z``."""
    best = top_k(scored, "z", k)
    lat, lon = labels.standard_labels(F.col("x"), F.col("y"), grid)
    return best.select("rank", lat.alias("lat_cell"), lon.alias("lon_cell"), "t", "z")


def hotspots_from_cube(cube: DataFrame, grid: Grid = STANDARD_GRID, k: int = TOP_K) -> DataFrame:
    """Top ``k`` cells by standard Gi* from a count cube (read more than once;
    materialize it first when it comes from a large scan).

    Cells with an empty neighbourhood all score at most the best empty score,
    which depends only on the neighbourhood size. The cells with counts nearby
    are ranked first. If the last of ``k`` rows scores strictly above the best
    empty score (with a margin for rounding), no other cell can rank, and the
    dense grid is never built; otherwise every grid cell is scored.
    """
    clipped = clip_to_grid(cube, grid)
    mom = mo.standard_moments(clipped, grid)
    best_empty = best_empty_score(grid, mom.mean, mom.sd)
    if best_empty is not None:
        ranked = materialize(rank_standard(getis_ord_sparse(clipped, grid, mom), grid, k))
        bar = best_empty + 1e-9 * abs(best_empty) + 1e-12
        if ranked.where(F.col("z") > F.lit(bar)).count() >= k:
            return ranked
    return rank_standard(getis_ord_standard(cube, grid, mom), grid, k)


def hotspots(points: DataFrame, grid: Grid = STANDARD_GRID, env: Envelope = STUDY_ENVELOPE,
             k: int = TOP_K, step: str = "day", start: dt.date | str | None = None) -> DataFrame:
    """The ``k`` hottest space-time cells by standard Gi*.

    Every cell of ``grid`` is scored (empty ones with ``v = 0``); the result
    is ``rank, lat_cell, lon_cell, t, z``, best first, ties by ``x, y, t``.
    """
    cube = materialize(standard_cube(points, grid, env, step, start))
    return hotspots_from_cube(cube, grid, k)


def hotspot_map(points: DataFrame, grid: Grid = STANDARD_GRID, env: Envelope = STUDY_ENVELOPE) -> DataFrame:
    """Every cell of ``grid`` with ``lat_cell, lon_cell, v, local_sum, w, z``."""
    cube = materialize(standard_cube(points, grid, env))
    return label_scores(getis_ord_standard(cube, grid), grid)


def label_scores(scored: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    lat, lon = labels.standard_labels(F.col("x"), F.col("y"), grid)
    return scored.select("x", "y", "t", lat.alias("lat_cell"), lon.alias("lon_cell"),
                         "v", "local_sum", "w", "z")


def significant_cells(scored_map: DataFrame, level: float = SIGNIFICANT_Z) -> DataFrame:
    """Cells of a scored map whose ``z`` reaches ``level``."""
    return (scored_map.where(F.col("z") >= F.lit(level))
            .select("x", "y", "t", "lat_cell", "lon_cell", "z"))


def hotspot_persistence(significant: DataFrame) -> DataFrame:
    """How persistently each space cell is hot: ``x, y, lat_cell, lon_cell,
    hot_days, longest_run, first_hot_day`` for every cell that is a
    significant hot spot on at least one step.

    Consecutive hot steps are found by gaps and islands: within a cell,
    ``t`` minus the step's rank is constant along a run. The window holds
    one space cell's hot steps, at most ``nt`` rows, however large the input.
    """
    order = Window.partitionBy("x", "y").orderBy("t")
    runs = (significant.select("x", "y", "lat_cell", "lon_cell", "t")
            .withColumn("island", F.col("t") - F.row_number().over(order))
            .groupBy("x", "y", "lat_cell", "lon_cell", "island")
            .agg(F.count(F.lit(1)).cast("long").alias("length"), F.min("t").alias("start")))
    return runs.groupBy("x", "y", "lat_cell", "lon_cell").agg(
        F.sum("length").cast("long").alias("hot_days"),
        F.max("length").cast("long").alias("longest_run"),
        F.min("start").cast("long").alias("first_hot_day"))


# --- the fitted-grid profile -------------------------------------------------

def fitted_cells(points: DataFrame, grid: ft.FittedGrid) -> DataFrame:
    """Kept points with ``x, y, cell_id`` (first closed cell) and ``t``."""
    return (ft.first_cells(points, grid)
            .withColumn("t", timesteps.day_of_month_step(F.col("ts"))))


def fitted_cube(points: DataFrame, env: Envelope = STUDY_ENVELOPE
                ) -> tuple[DataFrame | None, ft.FittedGrid | None]:
    """The fitted grid of the kept points and their count cube on it.

    ``(None, None)`` when no point is kept.
    """
    kept = filter_envelope(points, env)
    grid = ft.fit_grid(kept)
    if grid is None:
        return None, None
    return count_by_cell(fitted_cells(kept, grid)), grid


def hotspots_fitted(points: DataFrame, env: Envelope = STUDY_ENVELOPE, k: int = TOP_K) -> DataFrame:
    """Top ``k`` occupied cells by the fitted profile's Gi* variant.

    Result ``rank, x, y, lat_cell, lon_cell, t, z`` with the profile's
    mixed-axis labels (two cells can share a label).
    """
    spark = points.sparkSession
    cube, grid = fitted_cube(points, env)
    if cube is None:
        return spark.createDataFrame([], FITTED_RANKED_SCHEMA)
    cube = materialize(cube)
    best = top_k(getis_ord_fitted(cube, grid), "z", k)
    lat, lon = labels.fitted_grid_labels(F.col("x"), F.col("y"), F.lit(grid.x0), F.lit(grid.y0))
    return best.select("rank", "x", "y", lat.alias("lat_cell"), lon.alias("lon_cell"), "t", "z")


def rank_hotspots(points: DataFrame, profile: str = "standard", env: Envelope = STUDY_ENVELOPE,
                  k: int = TOP_K) -> DataFrame:
    """The ``k`` hottest cells of ``points`` under either profile.

    ``standard``: :func:`hotspots` on the 55 x 40 x 31 grid, every cell
    scored. ``fitted``: :func:`hotspots_fitted`, a grid fitted to the data
    with truncating moments; its rows also carry ``x`` and ``y``.
    """
    if profile == "standard":
        return hotspots(points, env=env, k=k)
    if profile == "fitted":
        return hotspots_fitted(points, env=env, k=k)
    raise ValueError(f"unknown profile {profile!r}")
