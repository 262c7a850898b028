"""Study area, grid and profile definitions.

Everything here is a small frozen value that enters Spark plans as literals.
The defaults describe the classic taxi hot-spot study: pickups inside the
New York envelope, binned into 0.01-degree cells and one-day time steps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Envelope:
    """A longitude/latitude box. ``closed`` keeps points on its edges."""

    west: float
    south: float
    east: float
    north: float
    closed: bool = True


# The study area: longitude -74.25 .. -73.70, latitude 40.50 .. 40.90.
STUDY_ENVELOPE = Envelope(-74.25, 40.50, -73.70, 40.90, closed=True)
# The same area with its edges excluded.
OPEN_ENVELOPE = Envelope(-74.25, 40.50, -73.70, 40.90, closed=False)
# A wider area for cube summaries: its east edge is -73.20.
WIDE_ENVELOPE = Envelope(-74.25, 40.50, -73.20, 40.90, closed=True)


@dataclass(frozen=True)
class Grid:
    """A regular space-time grid.

    ``x`` indexes longitude columns from ``x0``, ``y`` latitude rows from
    ``y0``, and ``t`` time steps; the grid has ``nx * ny * nt`` cells.
    ``scale`` is the number of cells per degree (100 for 0.01-degree cells),
    which is also the unit of the cell labels.
    """

    x0: float
    y0: float
    scale: int
    nx: int
    ny: int
    nt: int

    @property
    def size(self) -> float:
        return 1.0 / self.scale

    @property
    def n_cells(self) -> int:
        return self.nx * self.ny * self.nt

    @property
    def label_x0(self) -> int:
        """West edge in label units (hundredths of a degree by default)."""
        return round(self.x0 * self.scale)

    @property
    def label_y0(self) -> int:
        return round(self.y0 * self.scale)

    def with_time_steps(self, nt: int) -> "Grid":
        return Grid(self.x0, self.y0, self.scale, self.nx, self.ny, nt)

    @staticmethod
    def covering(env: Envelope, scale: int = 100, nt: int = 31) -> "Grid":
        """The grid of ``1 / scale``-degree cells covering ``env``.

        The edges are snapped outward in whole cells using integer units
        (rounded to nanodegrees first), so an envelope on cell lines keeps
        exactly its own cells: the study area gives 55 x 40 cells.
        """
        step = round(1e9 / scale)
        west, east = math.floor(env.west * 1e9 + 0.5), math.floor(env.east * 1e9 + 0.5)
        south, north = math.floor(env.south * 1e9 + 0.5), math.floor(env.north * 1e9 + 0.5)
        x_lo, x_hi = west // step, -(-east // step)
        y_lo, y_hi = south // step, -(-north // step)
        return Grid(x0=x_lo / scale, y0=y_lo / scale, scale=scale,
                    nx=max(x_hi - x_lo, 1), ny=max(y_hi - y_lo, 1), nt=nt)


# 55 x 40 cells of 0.01 degrees over the study area, 31 days.
STANDARD_GRID = Grid(x0=-74.25, y0=40.50, scale=100, nx=55, ny=40, nt=31)
# Ten times finer: 550 x 400 cells of 0.001 degrees, 31 days.
FINE_GRID = Grid(x0=-74.25, y0=40.50, scale=1000, nx=550, ny=400, nt=31)
# The standard space grid with one-hour steps over 31 days.
HOURLY_GRID = STANDARD_GRID.with_time_steps(31 * 24)

# Number of hottest cells a report keeps.
TOP_K = 50
# Two-sided 5% level of a standard normal score.
SIGNIFICANT_Z = 1.96
