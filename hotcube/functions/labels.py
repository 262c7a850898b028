"""Cell ids and human-readable cell labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hotcube.grid import Grid


def cell_id(x: Column, y: Column, ny: int | Column) -> Column:
    """Row-major id of a space cell, ``x * ny + y``."""
    ny = ny if isinstance(ny, Column) else F.lit(int(ny))
    return (x * ny + y).cast("long")


def cell_x(cell: Column, ny: int) -> Column:
    """Column index of a space-cell id (inverse of :func:`cell_id`)."""
    return F.floor(cell / F.lit(int(ny))).cast("long")


def cell_y(cell: Column, ny: int) -> Column:
    """Row index of a space-cell id."""
    return F.pmod(cell, F.lit(int(ny))).cast("long")


def cell_code(x: Column, y: Column, t: Column, grid: Grid) -> Column:
    """One long per space-time cell, ``(x * ny + y) * nt + t``."""
    return ((x * F.lit(grid.ny) + y) * F.lit(grid.nt) + t).cast("long")


def standard_labels(x: Column, y: Column, grid: Grid) -> tuple[Column, Column]:
    """``(lat_cell, lon_cell)``: the cell's south-west corner in label units
    (hundredths of a degree on the standard grid)."""
    return ((F.lit(grid.label_y0) + y).cast("long"),
            (F.lit(grid.label_x0) + x).cast("long"))


def fitted_grid_labels(x: Column, y: Column, x0: Column, y0: Column) -> tuple[Column, Column]:
    """``(lat_cell, lon_cell)`` of the fitted profile.

    These labels add the longitude index to the latitude label and the
    latitude index to the longitude label, shifted by one each way:
    ``lat_cell = trunc(y0 * 100) + x - 1``, ``lon_cell = trunc(x0 * 100) + y + 1``.
    They only match the cell's corner near the grid's diagonal, and two
    cells can share one; they are kept so fitted results can be compared
    with outputs labelled this way.
    """
    lat = (y0 * F.lit(100.0)).cast("long") + x - F.lit(1)
    lon = (x0 * F.lit(100.0)).cast("long") + y + F.lit(1)
    return lat.cast("long"), lon.cast("long")
