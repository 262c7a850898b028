"""Ready-made jobs over a folder of tables holding ``cell_tallies``: partial
pickup counts per input split and cell, merged into one cube first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.grid import STANDARD_GRID
from hotcube.operators import cells as cl
from hotcube.operators import moments as mo
from hotcube.operators import neighborhood as nb
from hotcube.operators.getis_ord import getis_ord_standard as score_standard
from hotcube.operators.ranking import top_k, top_k_per_group
from hotcube.plans import hotspots as hs
from hotcube.session import materialize, scratch_path
from hotcube.sources import sinks
from hotcube.sources.tallies import cube_from_tallies as merge_tallies


def tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's per-split partial counts."""
    return spark.read.parquet(f"{tables_dir}/cell_tallies.parquet")


def cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged count cube ``x, y, t, v``."""
    return merge_tallies(tallies(spark, tables_dir))


def _in_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.clip_to_grid(cube(spark, tables_dir), STANDARD_GRID)


def cube_from_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-split partial counts merged into one count per cell, retried splits counted once."""
    return cube(spark, tables_dir)


def grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every space cell of the standard grid with id, corner and month total."""
    return cl.grid_cells(cube(spark, tables_dir), STANDARD_GRID)


def grid_cells_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every space-time cell of the standard grid with its count, 0 when empty."""
    return cl.grid_cells_with_time(cube(spark, tables_dir), STANDARD_GRID)


def label_cells_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied space cells labelled by their south-west corner."""
    return cl.occupied_space_labels(cube(spark, tables_dir), STANDARD_GRID)


def neighbors_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each occupied cell's clipped 3 x 3 x 3 neighbours."""
    return nb.neighbors_standard(cube(spark, tables_dir), STANDARD_GRID)


def neighbor_count_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhood size of each in-grid occupied cell."""
    return nb.neighbor_count_standard(cube(spark, tables_dir), STANDARD_GRID)


def neighborhood_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts summed over each occupied cell's clipped neighbourhood."""
    return nb.neighborhood_sum_standard(cube(spark, tables_dir), STANDARD_GRID)


def scatter_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell's count added to all 27 cells around it, off-grid targets kept."""
    return nb.scatter_sum(cube(spark, tables_dir))


def scatter_sum_clipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell's count added to the in-grid cells around it."""
    return nb.scatter_sum(_in_grid(spark, tables_dir), STANDARD_GRID)


def global_moments_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments over all 68,200 standard cells, empty ones as 0."""
    return mo.global_moments_standard(cube(spark, tables_dir), STANDARD_GRID)


def global_moments_real(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real-valued moments over the occupied cells only."""
    return mo.global_moments_real(cube(spark, tables_dir))


def getis_ord_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard Gi* of every grid cell from the merged tallies."""
    return score_standard(materialize(cube(spark, tables_dir)), STANDARD_GRID)


def hotspots_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard Gi* top 50 computed from the merged tallies."""
    return hs.hotspots_from_cube(materialize(cube(spark, tables_dir)), STANDARD_GRID)


def densest_neighborhoods_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 cells with the most pickups in their neighbourhood, from the merged tallies."""
    sums = nb.scatter_sum(_in_grid(spark, tables_dir), STANDARD_GRID)
    return top_k(sums, "local_sum").select("rank", "x", "y", "t", "local_sum")


def top_cells_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 busiest cells of the merged cube."""
    return top_k(cube(spark, tables_dir), "v").select("rank", "x", "y", "t", "v")


def top_cells_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day, the 50 busiest space cells."""
    best = top_k_per_group(cube(spark, tables_dir), ["t"], "v", ties=("x", "y"))
    return best.select("t", "rank", "x", "y", "v")


def write_cells_text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``SpaceTimeValueTuple`` record per cube cell, written as text and
    read back."""
    path = scratch_path(spark, "cell-records")
    sinks.write_text(sinks.cell_records(cube(spark, tables_dir)), path)
    return spark.read.text(path).select(F.col("value"))
