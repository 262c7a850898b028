"""Grids sized from the data: the extent of the points, the fitted grid of
the fitted profile, and an aligned grid snapped to whole cells.

The fitted grid has its origin at the points' minimum longitude and latitude
and ``trunc(span * 100) + 1`` cells per axis, plus one padding column and row
that no point reaches. Binning on it uses closed cells: a point takes the
lowest cell ``[i, i + 1]`` (in units of 0.01 degree from the origin) that
holds it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.functions import binning, labels

DAYS = 31


def extent(points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """One row: ``points`` and the min and max of longitude and latitude.

    A single partial-then-final aggregate; the four extremes come from one
    pass. With no points the count is 0 and the extremes null.
    """
    return points.agg(F.count(F.lit(1)).cast("long").alias("points"),
                      F.min(lon).alias("min_lon"), F.max(lon).alias("max_lon"),
                      F.min(lat).alias("min_lat"), F.max(lat).alias("max_lat"))


def _fit_columns(x0: Column, y0: Column, max_lon: Column, max_lat: Column) -> dict[str, Column]:
    xc = ((max_lon - x0) * F.lit(100.0)).cast("long") + F.lit(1)
    yc = ((max_lat - y0) * F.lit(100.0)).cast("long") + F.lit(1)
    return {"x0": x0, "y0": y0, "max_lon": max_lon, "max_lat": max_lat,
            "xc": xc.cast("long"), "yc": yc.cast("long"),
            "nx": (xc + F.lit(1)).cast("long"), "ny": (yc + F.lit(1)).cast("long"),
            "nt": F.lit(DAYS).cast("long")}


def fit_grid_table(points: DataFrame) -> DataFrame:
    """The fitted grid as one row ``x0, y0, max_lon, max_lat, xc, yc, nx, ny, nt``;
    no row when there are no points."""
    e = extent(points).where(F.col("points") > 0)
    cols = _fit_columns(F.col("min_lon"), F.col("min_lat"), F.col("max_lon"), F.col("max_lat"))
    return e.select(*[c.alias(n) for n, c in cols.items()])


@dataclass(frozen=True)
class FittedGrid:
    """A grid fitted to the data; ``xc, yc`` count the cells the points span."""

    x0: float
    y0: float
    max_lon: float
    max_lat: float
    xc: int
    yc: int
    nt: int = DAYS

    @property
    def nx(self) -> int:
        return self.xc + 1

    @property
    def ny(self) -> int:
        return self.yc + 1


def fit_grid(points: DataFrame) -> FittedGrid | None:
    """Fit the grid to ``points``; ``None`` when there are none.

    Brings one row of four doubles to the driver, so the grid enters later
    plans as literals.
    """
    row = fit_grid_table(points).first()
    if row is None:
        return None
    return FittedGrid(row["x0"], row["y0"], row["max_lon"], row["max_lat"], row["xc"], row["yc"])


def translate_origin(points: DataFrame, x0: float | Column, y0: float | Column) -> DataFrame:
    """Add ``dx = lon - x0`` and ``dy = lat - y0`` as double differences."""
    x0 = x0 if isinstance(x0, Column) else F.lit(float(x0))
    y0 = y0 if isinstance(y0, Column) else F.lit(float(y0))
    return points.withColumns({"dx": F.col("lon") - x0, "dy": F.col("lat") - y0})


def translate_to_extent(points: DataFrame) -> DataFrame:
    """Shift points so their south-west extreme is the origin.

    The minimum is one aggregate of two columns, fetched as one row.
    """
    x0, y0 = points.agg(F.min("lon"), F.min("lat")).first()
    return translate_origin(points, F.lit(x0).cast("double"), F.lit(y0).cast("double"))


def first_cells(points: DataFrame, grid: FittedGrid) -> DataFrame:
    """Add ``x, y``: the lowest closed cell holding each point, and ``cell_id``."""
    x = binning.first_closed_index(F.col("lon"), grid.x0)
    y = binning.first_closed_index(F.col("lat"), grid.y0)
    return (points.withColumns({"x": x, "y": y})
            .withColumn("cell_id", labels.cell_id(F.col("x"), F.col("y"), grid.ny)))


def all_cells(points: DataFrame, grid: FittedGrid) -> DataFrame:
    """One row per (point, closed cell holding it): 1, 2 or 4 rows a point.

    The candidates come from arithmetic on each point, never from a join of
    points against the grid.
    """
    xs = binning.closed_cell_range(F.col("lon"), grid.x0, 100, grid.nx)
    ys = binning.closed_cell_range(F.col("lat"), grid.y0, 100, grid.ny)
    return (points.withColumn("x", F.explode(xs)).withColumn("y", F.explode(ys))
            .withColumn("cell_id", labels.cell_id(F.col("x"), F.col("y"), grid.ny)))


def fit_grid_envelope(points: DataFrame, scale: int = 100) -> DataFrame:
    """An aligned grid covering the points: their extent snapped outward to
    whole cells, in units of ``1 / scale`` degrees.

    One row ``west, south, nx, ny, nt``; no row when there are no points.
    """
    e = extent(points).where(F.col("points") > 0)
    west = binning.snap_down(F.col("min_lon"), scale)
    east = binning.snap_up(F.col("max_lon"), scale)
    south = binning.snap_down(F.col("min_lat"), scale)
    north = binning.snap_up(F.col("max_lat"), scale)
    return e.select(west.alias("west"), south.alias("south"),
                    F.greatest(east - west, F.lit(1)).cast("long").alias("nx"),
                    F.greatest(north - south, F.lit(1)).cast("long").alias("ny"),
                    F.lit(DAYS).cast("long").alias("nt"))
