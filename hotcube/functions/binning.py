"""Column expressions that turn coordinates into grid indices.

Three binning rules exist because grid lines are ambiguous in binary
floating point: ``(40.51 - 40.5) / 0.01`` is 0.99999999999986, not 1.

* ``exact`` rounds every coordinate to an integer number of nanodegrees
  first, so a point on a grid line always goes to the upper cell.
* ``floor`` divides in doubles and floors, the plain floating-point rule.
* ``first_closed`` is the rule of the fitted profile: cells
  are closed intervals and a point takes the lowest one that holds it.

All of them are built-in expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hotcube.grid import Grid

NANO = 1e9


def nano_units(value: float) -> int:
    """``floor(value * 1e9 + 0.5)`` for a constant, exactly as Spark computes it."""
    return math.floor(value * NANO + 0.5)


def to_nano(c: Column) -> Column:
    """``floor(c * 1e9 + 0.5)`` as a long: the coordinate in nanodegrees."""
    return F.floor(c * F.lit(NANO) + F.lit(0.5))


def int_div(a: Column, b: Column | int) -> Column:
    """Integer division truncating toward zero (SQL ``div``) on longs."""
    b = b if isinstance(b, Column) else F.lit(int(b))
    return ((a - (a % b)) / b).cast("long")


def exact_index(c: Column, origin: float, scale: int, n: int) -> Column:
    """Cell index of ``c`` by the exact integer rule, capped at ``n - 1``.

    ``(q(c) - q(origin)) div q(1 / scale)`` with ``q`` rounding to whole
    nanodegrees. Callers filter to the envelope first, so the index is never
    negative; the cap puts the east and north edges into the last cell.
    """
    step = nano_units(1.0 / scale)
    raw = int_div(to_nano(c) - F.lit(nano_units(origin)), step)
    return F.least(raw, F.lit(n - 1).cast("long"))


def floor_index(c: Column, origin: float, size: float) -> Column:
    """``floor((c - origin) / size)`` in IEEE doubles, uncapped."""
    return F.floor((c - F.lit(float(origin))) / F.lit(float(size))).cast("long")


def first_closed_index(c: Column, origin: Column | float, scale: int = 100) -> Column:
    """Lowest closed cell ``[i, i + 1]`` holding ``u = (c - origin) * scale``.

    The subtraction happens before the multiplication, in doubles, so that
    fitted-grid results are reproducible bit for bit: ``max(ceil(u) - 1, 0)``.
    """
    origin = origin if isinstance(origin, Column) else F.lit(float(origin))
    u = (c - origin) * F.lit(float(scale))
    return F.greatest(F.ceil(u) - F.lit(1), F.lit(0)).cast("long")


def closed_cell_range(c: Column, origin: Column | float, scale: int, n: Column | int) -> Column:
    """Every closed cell index ``i`` with ``i <= u <= i + 1``, ``0 <= i < n``.

    A point strictly inside a cell gets one index, a point on a grid line two.
    Returned as an array for ``explode``.
    """
    origin = origin if isinstance(origin, Column) else F.lit(float(origin))
    n = n if isinstance(n, Column) else F.lit(int(n))
    u = (c - origin) * F.lit(float(scale))
    lo = F.greatest(F.ceil(u) - F.lit(1), F.lit(0)).cast("long")
    hi = F.least(F.floor(u), n - F.lit(1)).cast("long")
    return F.sequence(lo, hi)


def exact_cells(lon: Column, lat: Column, grid: Grid) -> tuple[Column, Column]:
    """``(x, y)`` of the exact integer rule on ``grid``."""
    return (exact_index(lon, grid.x0, grid.scale, grid.nx),
            exact_index(lat, grid.y0, grid.scale, grid.ny))


def floor_cells(lon: Column, lat: Column, grid: Grid) -> tuple[Column, Column]:
    """``(x, y)`` of the floating-point floor rule on ``grid``."""
    return (floor_index(lon, grid.x0, grid.size),
            floor_index(lat, grid.y0, grid.size))


def to_fixed_point(c: Column, scale: int = 1000) -> Column:
    """``c * scale`` truncated toward zero (not floored), as a long.

    NaN and null give null.
    """
    return F.when(~F.isnan(c), (c * F.lit(float(scale))).cast("long"))


def snap_down(c: Column, scale: int = 100) -> Column:
    """``floor(q(c) / q(1 / scale))`` with exact integer division: the grid
    line at or below ``c`` in units of ``1 / scale`` degrees."""
    return _floor_div(to_nano(c), nano_units(1.0 / scale))


def snap_up(c: Column, scale: int = 100) -> Column:
    """The grid line at or above ``c``, in units of ``1 / scale`` degrees."""
    step = nano_units(1.0 / scale)
    return -_floor_div(-to_nano(c), step)


def _floor_div(a: Column, b: int) -> Column:
    """Floor division of a long column by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")
