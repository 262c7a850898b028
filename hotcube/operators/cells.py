"""From points to cells: binning, the count cube, and the dense grid.

A *cube* DataFrame has ``x, y, t, v`` (all bigint), one row per occupied
space-time cell. Its size is bounded by the grid, not by the input, which is
what keeps every step after the count cheap at any input size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions import binning, labels, timesteps
from hotcube.grid import STANDARD_GRID, Grid

CUBE_KEYS = ["x", "y", "t"]


def assign_cells(points: DataFrame, grid: Grid = STANDARD_GRID, rule: str = "exact",
                 step: str = "day", start: dt.date | str | None = None,
                 ts: str = "ts", lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add ``x, y, t`` to envelope-filtered points.

    ``rule="exact"`` bins in whole nanodegrees (points on grid lines go to
    the upper cell, the east and north edges into the last cell);
    ``rule="floor"`` divides and floors in doubles, uncapped. ``step`` picks
    the time axis (see :func:`hotcube.functions.timesteps.time_step`).
    """
    if rule == "exact":
        x, y = binning.exact_cells(F.col(lon), F.col(lat), grid)
    elif rule == "floor":
        x, y = binning.floor_cells(F.col(lon), F.col(lat), grid)
    else:
        raise ValueError(f"unknown binning rule {rule!r}")
    t = timesteps.time_step(F.col(ts), step, start)
    return points.withColumns({"x": x, "y": y, "t": t})


def in_grid(grid: Grid, x: str = "x", y: str = "y", t: str = "t") -> Column:
    """True for indices inside ``grid`` on all three axes."""
    return (F.col(x).between(0, grid.nx - 1) & F.col(y).between(0, grid.ny - 1)
            & F.col(t).between(0, grid.nt - 1))


def clip_to_grid(cells: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """Drop rows whose ``x, y, t`` fall outside ``grid``."""
    return cells.where(in_grid(grid))


def count_by_cell(cells: DataFrame) -> DataFrame:
    """The count cube: points per ``(x, y, t)``.

    A partial count runs before the shuffle, so each task ships at most one
    row per cell it saw; a hub cell holding a third of all points costs no
    more than any other cell.
    """
    return cells.groupBy(*CUBE_KEYS).agg(F.count(F.lit(1)).cast("long").alias("v"))


def dense_cells(spark: SparkSession, grid: Grid = STANDARD_GRID, with_time: bool = True) -> DataFrame:
    """Every cell of ``grid``: ``x, y, t`` (or ``x, y``), generated from a range.

    Rows are decoded from one long id, so the grid is spread over all tasks
    and never built on the driver.
    """
    if with_time:
        ids = spark.range(grid.n_cells)
        per_x = grid.ny * grid.nt
        return ids.select(
            F.floor(F.col("id") / F.lit(per_x)).cast("long").alias("x"),
            F.pmod(F.floor(F.col("id") / F.lit(grid.nt)), F.lit(grid.ny)).cast("long").alias("y"),
            F.pmod(F.col("id"), F.lit(grid.nt)).cast("long").alias("t"))
    ids = spark.range(grid.nx * grid.ny)
    return ids.select(labels.cell_x(F.col("id"), grid.ny).alias("x"),
                      labels.cell_y(F.col("id"), grid.ny).alias("y"))


def grid_cells(cube: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """Every space cell with its id, south-west corner and total count.

    The dense grid (count 0) and the clipped cube are unioned and summed in
    one aggregate, so empty cells appear without a join.
    """
    spark = cube.sparkSession
    dense = dense_cells(spark, grid, with_time=False).withColumn("v", F.lit(0).cast("long"))
    occupied = clip_to_grid(cube, grid).select("x", "y", "v")
    totals = dense.unionByName(occupied).groupBy("x", "y").agg(F.sum("v").cast("long").alias("v"))
    return totals.select(
        "x", "y", labels.cell_id(F.col("x"), F.col("y"), grid.ny).alias("cell_id"),
        (F.lit(grid.x0) + F.col("x") * F.lit(grid.size)).alias("lon0"),
        (F.lit(grid.y0) + F.col("y") * F.lit(grid.size)).alias("lat0"),
        "v")


def grid_cells_with_time(cube: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """Every space-time cell with its count, 0 when empty."""
    spark = cube.sparkSession
    dense = dense_cells(spark, grid).withColumn("v", F.lit(0).cast("long"))
    occupied = clip_to_grid(cube, grid).select(*CUBE_KEYS, "v")
    totals = dense.unionByName(occupied).groupBy(*CUBE_KEYS).agg(F.sum("v").cast("long").alias("v"))
    return totals.select(*CUBE_KEYS, labels.cell_id(F.col("x"), F.col("y"), grid.ny).alias("cell_id"), "v")


def cell_ids(cells: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """Distinct space cells ``x, y`` with their id ``x * ny + y``."""
    return (cells.select("x", "y").distinct()
            .withColumn("cell_id", labels.cell_id(F.col("x"), F.col("y"), grid.ny)))


def decode_cell_ids(ids: DataFrame, grid: Grid = STANDARD_GRID, column: str = "cell_id") -> DataFrame:
    """Add ``x, y`` decoded from a row-major space-cell id (``x * ny + y``)."""
    return ids.withColumns({"x": labels.cell_x(F.col(column), grid.ny),
                            "y": labels.cell_y(F.col(column), grid.ny)})


def occupied_space_labels(cube: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """One row per space cell occupied on at least one day, with its label."""
    cells = clip_to_grid(cube, grid).select("x", "y").distinct()
    lat, lon = labels.standard_labels(F.col("x"), F.col("y"), grid)
    return cells.select("x", "y", lat.alias("lat_cell"), lon.alias("lon_cell"))
