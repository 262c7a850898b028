"""Follow-up analyses on scored cells: connected hot-spot clusters, and an
approximate count of occupied cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.functions import labels
from hotcube.grid import STANDARD_GRID, Grid
from hotcube.operators.components import connected_components
from hotcube.operators.neighborhood import OFFSETS, offsets

# Half of the 26 neighbour offsets: each adjacent pair is found once.
FORWARD_OFFSETS = [o for o in OFFSETS if o > (0, 0, 0)]


def adjacent_pairs(cells: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """``a, b``: codes of cells of ``cells`` that touch (``|dx|, |dy|, |dt| <= 1``).

    Each cell looks at 13 forward neighbours and an equi-join on the cell
    code keeps those present; no pair of non-adjacent cells is formed.
    """
    e = cells.select("x", "y", "t", F.inline(offsets(FORWARD_OFFSETS)))
    x2, y2, t2 = F.col("x") + F.col("dx"), F.col("y") + F.col("dy"), F.col("t") + F.col("dt")
    cand = e.where(x2.between(0, grid.nx - 1) & y2.between(0, grid.ny - 1)
                   & t2.between(0, grid.nt - 1)).select(
        labels.cell_code(F.col("x"), F.col("y"), F.col("t"), grid).alias("a"),
        labels.cell_code(x2, y2, t2, grid).alias("b"))
    present = cells.select(labels.cell_code(F.col("x"), F.col("y"), F.col("t"), grid).alias("b"))
    return cand.join(present, "b").select("a", "b")


def hotspot_clusters(significant: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """``x, y, t, z, cluster_id, cluster_size`` for each significant cell.

    Cells are joined into clusters through adjacency; ``cluster_id`` is the
    smallest code ``(x * ny + y) * nt + t`` in the cluster. Sizes come from
    an aggregate joined back, so a large cluster is never gathered into one
    task.
    """
    cells = significant.select("x", "y", "t", "z").withColumn(
        "id", labels.cell_code(F.col("x"), F.col("y"), F.col("t"), grid))
    comp = connected_components(cells.select("id"), adjacent_pairs(cells, grid))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return (cells.join(comp, "id").join(sizes, "component")
            .select("x", "y", "t", "z", F.col("component").alias("cluster_id"), "cluster_size"))


def cluster_summary(clusters: DataFrame, grid: Grid = STANDARD_GRID) -> DataFrame:
    """One row per hot-spot cluster: ``cluster_id, cells, days, first_day,
    last_day, west, east, south, north`` (label units) and the peak cell
    ``peak_lat_cell, peak_lon_cell, peak_t, peak_z``.

    A single aggregate keyed by cluster: partial aggregation keeps even a
    cluster holding most cells to one small row per task before the shuffle.
    """
    lat, lon = labels.standard_labels(F.col("x"), F.col("y"), grid)
    peak = F.max_by(F.struct(lat.alias("lat_cell"), lon.alias("lon_cell"), F.col("t"), F.col("z")),
                    F.struct(F.col("z"), -F.col("x"), -F.col("y"), -F.col("t")))
    summary = clusters.groupBy("cluster_id").agg(
        F.count(F.lit(1)).cast("long").alias("cells"),
        F.count_distinct("t").cast("long").alias("days"),
        F.min("t").alias("first_day"), F.max("t").alias("last_day"),
        F.min(lon).alias("west"), F.max(lon).alias("east"),
        F.min(lat).alias("south"), F.max(lat).alias("north"),
        peak.alias("peak"))
    return summary.select("cluster_id", "cells", "days", "first_day", "last_day", "west", "east",
                          "south", "north", F.col("peak.lat_cell").alias("peak_lat_cell"),
                          F.col("peak.lon_cell").alias("peak_lon_cell"),
                          F.col("peak.t").alias("peak_t"), F.col("peak.z").alias("peak_z"))


def approx_occupied_cells(cells: DataFrame, grid: Grid = STANDARD_GRID, rsd: float = 0.01) -> DataFrame:
    """One row ``occupied_cells``: a HyperLogLog++ estimate of the distinct
    ``x, y, t`` among binned points, without an exact distinct count.

    The sketch is built per task and merged, so it costs one pass and no
    shuffle of the cells; ``rsd`` is the target relative standard deviation.
    """
    code = labels.cell_code(F.col("x"), F.col("y"), F.col("t"), grid)
    return cells.agg(F.approx_count_distinct(code, rsd).cast("double").alias("occupied_cells"))
