"""Surges: places and days with far more points than that place and those days
usually have, by a space-time scan statistic (Kulldorff, "A spatial scan
statistic", 1997).

Every grid cell is the centre of a 3 x 3 x 3 window. If place and day were
independent, a window would hold ``E = A * B / N`` of the ``N`` points: ``A``
are those of its places on all days, ``B`` those of its days at all places. The
score is the log likelihood ratio of the observed count against that. Busy
places and busy days therefore do not count as surges by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.functions import labels
from hotcube.grid import STANDARD_GRID, TOP_K, Grid
from hotcube.operators.cells import clip_to_grid
from hotcube.operators.neighborhood import BROADCAST_MAX_CELLS, scatter_sum
from hotcube.operators.ranking import top_k
from hotcube.plans.hotspots import standard_cube
from hotcube.session import materialize

#: Windows share a cell when their centres are at most this far apart on each axis.
OVERLAP = 2


def surge_windows(cube: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """``x, y, t, observed, expected, score`` of every window of ``grid`` that
    holds more points than expected.

    Only windows with a point can, so the dense grid is never built. The cube
    is read several times; materialize it first.
    """
    cube = clip_to_grid(cube, grid)
    one_day, one_place = grid.with_time_steps(1), Grid(grid.x0, grid.y0, grid.scale, 1, 1, grid.nt)
    zero = F.lit(0).cast("long")
    by_place = scatter_sum(cube.withColumn("t", zero), one_day).select("x", "y", F.col("local_sum").alias("of_place"))
    by_day = scatter_sum(cube.withColumns({"x": zero, "y": zero}), one_place).select("t", F.col("local_sum").alias("of_days"))
    total = cube.agg(F.coalesce(F.sum("v"), F.lit(0)).cast("double")).first()[0]
    if grid.nx * grid.ny <= BROADCAST_MAX_CELLS:
        by_place = F.broadcast(by_place)

    observed, n = F.col("observed"), F.lit(total)
    windows = (scatter_sum(cube, grid).withColumnRenamed("local_sum", "observed")
               .join(by_place, ["x", "y"]).join(F.broadcast(by_day), "t")
               .withColumn("expected", F.col("of_place").cast("double") * F.col("of_days") / n)
               .where(observed > F.col("expected")))
    outside = F.when(observed < n, (n - observed) * F.log((n - observed) / (n - F.col("expected")))).otherwise(0.0)
    return windows.select("x", "y", "t", "observed", "expected",
                          (observed * F.log(observed / F.col("expected")) + outside).alias("score"))


def keep_apart(windows: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best windows no two of which share a cell, with their ``rank``.

    Windows are taken by descending score (ties by ``x, y, t``), each unless it
    shares a cell with one taken before. One taken window rules out at most
    5 x 5 x 5 centres, so the ``k`` windows are always among the first
    ``125 * k``: that many are fetched by a top-k and chosen from in order.
    """
    best = top_k(windows, "score", k * (2 * OVERLAP + 1) ** 3)
    row = F.struct("rank", *windows.columns)
    shares = lambda a, b: ((F.abs(a["x"] - b["x"]) <= OVERLAP) & (F.abs(a["y"] - b["y"]) <= OVERLAP)
                           & (F.abs(a["t"] - b["t"]) <= OVERLAP))

    def take(kept, window):
        full = F.size(kept) >= k
        return F.when(full | F.exists(kept, lambda other: shares(other, window)), kept).otherwise(
            F.concat(kept, F.array(window)))
    ordered = best.agg(F.array_sort(F.collect_list(row)).alias("windows"))
    kept = ordered.select(F.posexplode(F.aggregate("windows", F.slice("windows", 1, 0), take)).alias("at", "w"))
    return kept.select((F.col("at") + 1).cast("long").alias("rank"), *(F.col(f"w.{c}").alias(c) for c in windows.columns))


def surge_report(points: DataFrame, grid: Grid = STANDARD_GRID, k: int = TOP_K) -> DataFrame:
    """The ``k`` strongest surges of ``points``, each reported once: ``rank,
    lat_cell, lon_cell, t`` of the window's centre, ``observed, expected, score``."""
    cube = materialize(standard_cube(points, grid))
    lat, lon = labels.standard_labels(F.col("x"), F.col("y"), grid)
    return keep_apart(surge_windows(cube, grid), k).select(
        "rank", lat.alias("lat_cell"), lon.alias("lon_cell"), "t", "observed", "expected", "score")
