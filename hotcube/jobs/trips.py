"""Ready-made jobs over a folder of tables holding ``yellow_trips``.

Each function takes a session and the folder, reads ``yellow_trips.parquet``
from it and returns the job's result DataFrame. Jobs that write a report
write it below the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions import binning, labels, timesteps
from hotcube.grid import (FINE_GRID, HOURLY_GRID, OPEN_ENVELOPE, SIGNIFICANT_Z, STANDARD_GRID,
                          STUDY_ENVELOPE, WIDE_ENVELOPE, Grid)
from hotcube.operators import cells as cl
from hotcube.operators import fit as ft
from hotcube.operators import moments as mo
from hotcube.operators import neighborhood as nb
from hotcube.operators.envelope import filter_envelope
from hotcube.operators.getis_ord import getis_ord_fitted
from hotcube.operators.ranking import busiest_cell as busiest
from hotcube.plans import clusters as cu
from hotcube.plans import hotspots as hs
from hotcube.plans import surges, trends
from hotcube.plans.destinations import hotspot_destinations as destinations
from hotcube.session import materialize, scratch_path
from hotcube.sources import sinks
from hotcube.sources.trips import DROPOFF, trip_points

START_DATE = "2029-01-01"


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's typed trip table."""
    return spark.read.parquet(f"{tables_dir}/yellow_trips.parquet")


def pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup points ``ts, lon, lat`` of every trip row."""
    return trip_points(trips(spark, tables_dir))


def kept_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup points inside the study envelope."""
    return filter_envelope(pickups(spark, tables_dir), STUDY_ENVELOPE)


# --- envelope filters and per-row columns ------------------------------------

def filter_envelope_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pickup lies in the study envelope, edges included; every column kept."""
    return filter_envelope(trips(spark, tables_dir), STUDY_ENVELOPE, "pickup_longitude", "pickup_latitude")


def filter_envelope_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pickup lies strictly inside the study envelope, edges excluded."""
    return filter_envelope(trips(spark, tables_dir), OPEN_ENVELOPE, "pickup_longitude", "pickup_latitude")


def filter_envelope_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pickup lies in the wide summary envelope (east edge -73.20)."""
    return filter_envelope(trips(spark, tables_dir), WIDE_ENVELOPE, "pickup_longitude", "pickup_latitude")


def time_step_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's pickup time and day step (day of month - 1; months fold onto 31 days)."""
    ts = F.col("tpep_pickup_datetime")
    return trips(spark, tables_dir).select(ts, timesteps.day_of_month_step(ts).alias("t"))


def time_step_from_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's days since 1 January 2029; trips outside the month are dropped."""
    ts = F.col("tpep_pickup_datetime")
    stepped = trips(spark, tables_dir).select(ts, timesteps.days_from_start(ts, START_DATE).alias("t"))
    return stepped.where(F.col("t").between(0, STANDARD_GRID.nt - 1))


def to_fixed_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup coordinates in thousandths of a degree, truncated toward zero."""
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    return trips(spark, tables_dir).select(lon, lat, binning.to_fixed_point(lon).alias("lon_fp"),
                                           binning.to_fixed_point(lat).alias("lat_fp"))


def trip_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and bounding box of the pickups kept by the study envelope."""
    return ft.extent(kept_pickups(spark, tables_dir)).select(
        "points", "min_lon", "max_lon", "min_lat", "max_lat")


def translate_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept pickups shifted so that their south-west extreme is the origin."""
    return ft.translate_to_extent(kept_pickups(spark, tables_dir)).select("lon", "lat", "dx", "dy")


# --- binning and the standard cube -------------------------------------------

def _assigned(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    cells = cl.assign_cells(kept_pickups(spark, tables_dir), STANDARD_GRID, rule)
    return cells.select(F.col("ts").alias("tpep_pickup_datetime"), "lon", "lat", "x", "y", "t")


def assign_cells_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept pickups with their standard cell (exact rule: grid lines go up) and day."""
    return _assigned(spark, tables_dir, "exact")


def assign_cells_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept pickups binned by floating-point division and floor, uncapped."""
    return _assigned(spark, tables_dir, "floor")


def count_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard count cube: kept pickups per cell and day, empty cells absent."""
    return hs.standard_cube(pickups(spark, tables_dir))


def cell_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied standard space cells with their row-major id x * 40 + y."""
    return cl.cell_ids(hs.standard_cells(pickups(spark, tables_dir)), STANDARD_GRID)


def busiest_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard cell and day with the most kept pickups."""
    return busiest(hs.standard_cube(pickups(spark, tables_dir)))


def approx_occupied_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of occupied standard cells."""
    return cu.approx_occupied_cells(hs.standard_cells(pickups(spark, tables_dir)))


# --- standard Gi* ------------------------------------------------------------

def hotspots_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 hottest pickup cells by standard Gi* over all 68,200 grid cells."""
    return hs.hotspots(pickups(spark, tables_dir))


def hotspots_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 hottest cells by standard Gi* of dropoffs; rows without a dropoff are ignored."""
    points = trip_points(trips(spark, tables_dir), DROPOFF).where(F.col("ts").isNotNull())
    return hs.hotspots(points)


def hotspots_by_start_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard Gi* top 50 with days counted from 1 January 2029, other months dropped."""
    return hs.hotspots(pickups(spark, tables_dir), step="start", start=START_DATE)


def hotspots_fine_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard Gi* top 50 on 0.001-degree cells (550 x 400 x 31 grid)."""
    return hs.hotspots(pickups(spark, tables_dir), grid=FINE_GRID)


def hotspots_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard Gi* top 50 with one-hour steps (55 x 40 x 744 grid)."""
    return hs.hotspots(pickups(spark, tables_dir), grid=HOURLY_GRID, step="hour")


def hotspot_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole scored grid, written as a Parquet table and read back."""
    path = scratch_path(spark, "hotspot-map")
    sinks.write_table(hs.hotspot_map(pickups(spark, tables_dir)), path)
    return spark.read.parquet(path)


def significant_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard grid cells whose Gi* z-score reaches 1.96."""
    return hs.significant_cells(hs.hotspot_map(pickups(spark, tables_dir)))


def hotspot_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per space cell: days as a significant hot spot, longest run of hot days, first hot day."""
    return hs.hotspot_persistence(significant_cells(spark, tables_dir))


def hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Significant cells grouped into connected space-time clusters, with id and size."""
    significant = materialize(significant_cells(spark, tables_dir))
    return cu.hotspot_clusters(significant)


def hotspot_cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hot-spot cluster: size, days, space-time extent and peak cell."""
    return cu.cluster_summary(hotspot_clusters(spark, tables_dir))


def surge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 strongest surges: windows with far more pickups than their places
    and days usually have, no two of which share a cell."""
    return surges.surge_report(pickups(spark, tables_dir))


def hotspot_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each space cell, whether its daily Gi* scores rise or fall over the month."""
    return trends.hotspot_trends(hs.hotspot_map(pickups(spark, tables_dir)))


def hotspot_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid cell with the confidence at which it is a hot or a cold spot,
    corrected for testing all cells at once."""
    return trends.hotspot_confidence(hs.hotspot_map(pickups(spark, tables_dir)), STANDARD_GRID.n_cells)


def hotspot_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the trips of each of the 50 hottest pickup cells end."""
    return destinations(trips(spark, tables_dir), hotspots_trips(spark, tables_dir))


def write_hotspots_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship ranking written as one headerless CSV file and read back with line numbers."""
    path = scratch_path(spark, "hotspots-csv")
    sinks.write_hotspots(hotspots_trips(spark, tables_dir), path)
    return sinks.read_hotspots(spark, path)


# --- the fitted-grid profile -------------------------------------------------

def fit_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grid fitted to the kept pickups: origin at their minimum, one padding column and row."""
    return ft.fit_grid_table(kept_pickups(spark, tables_dir))


def fit_grid_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept pickups' extent snapped outward to whole hundredths of a degree."""
    return ft.fit_grid_envelope(kept_pickups(spark, tables_dir))


def _fitted(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ft.FittedGrid | None]:
    """Kept pickups and the grid fitted to them (``None`` without points)."""
    kept = kept_pickups(spark, tables_dir)
    return kept, ft.fit_grid(kept)


def _no_rows(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def first_cell_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept pickups in the first closed cell of the fitted grid, with the cell id."""
    kept, grid = _fitted(spark, tables_dir)
    if grid is None:
        return _no_rows(spark, "tpep_pickup_datetime timestamp_ntz, lon double, lat double, "
                               "x bigint, y bigint, t bigint, cell_id bigint")
    return hs.fitted_cells(kept, grid).select(
        F.col("ts").alias("tpep_pickup_datetime"), "lon", "lat", "x", "y", "t", "cell_id")


def all_cells_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every closed fitted-grid cell holding each kept pickup (1, 2 or 4 per point)."""
    kept, grid = _fitted(spark, tables_dir)
    if grid is None:
        return _no_rows(spark, "lon double, lat double, x bigint, y bigint, cell_id bigint")
    return ft.all_cells(kept, grid).select("lon", "lat", "x", "y", "cell_id")


def _fitted_cube(spark: SparkSession, tables_dir: str
                 ) -> tuple[DataFrame | None, ft.FittedGrid | None]:
    """The fitted-grid cube, checkpointed, and its grid (``None`` without points)."""
    cube, grid = hs.fitted_cube(pickups(spark, tables_dir))
    return (materialize(cube) if cube is not None else None), grid


CUBE_DDL = "x bigint, y bigint, t bigint, v bigint"


def count_cells_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count cube on the fitted grid with first-closed-cell binning."""
    cube, _ = hs.fitted_cube(pickups(spark, tables_dir))
    return cube if cube is not None else _no_rows(spark, CUBE_DDL)


def neighbors_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each fitted-grid cube cell, the neighbour offsets its edge rules keep."""
    cube, grid = _fitted_cube(spark, tables_dir)
    if cube is None:
        return _no_rows(spark, "x bigint, y bigint, t bigint, x2 bigint, y2 bigint, t2 bigint")
    return nb.neighbors_fitted(cube, grid.xc, grid.ny, grid.nt)


def neighbor_count_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhood size of each fitted-grid cube cell under its edge rules."""
    cube, grid = _fitted_cube(spark, tables_dir)
    if cube is None:
        return _no_rows(spark, "x bigint, y bigint, t bigint, w bigint")
    return nb.neighbor_count_fitted(cube, grid.xc, grid.ny, grid.nt)


def neighborhood_sum_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts summed over each fitted-grid cube cell's neighbourhood."""
    cube, grid = _fitted_cube(spark, tables_dir)
    if cube is None:
        return _no_rows(spark, "x bigint, y bigint, t bigint, v bigint, local_sum bigint")
    return nb.neighborhood_sum_fitted(cube, grid.xc, grid.ny, grid.nt)


def global_moments_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted profile's moments: occupied cells, truncating divisions."""
    cube, _ = _fitted_cube(spark, tables_dir)
    if cube is None:
        return _no_rows(spark, "n bigint, total bigint, total_sq bigint, m bigint, "
                               "sq_div_n bigint, s double")
    return mo.global_moments_fitted(cube)


def getis_ord_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted profile's Gi* z-score of every occupied cell."""
    cube, grid = _fitted_cube(spark, tables_dir)
    if cube is None:
        return _no_rows(spark, "x bigint, y bigint, t bigint, v bigint, local_sum bigint, "
                               "w bigint, z double")
    return getis_ord_fitted(cube, grid)


def hotspot_clusters_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied fitted-grid cells whose fitted Gi* reaches 1.96, grouped into
    connected space-time clusters; cluster ids use the fitted grid's codes."""
    cube, grid = _fitted_cube(spark, tables_dir)
    if cube is None:
        return _no_rows(spark, "x bigint, y bigint, t bigint, z double, cluster_id bigint, "
                               "cluster_size bigint")
    scores = getis_ord_fitted(cube, grid)
    significant = materialize(scores.where(F.col("z") >= F.lit(SIGNIFICANT_Z)).select("x", "y", "t", "z"))
    cells = Grid(x0=grid.x0, y0=grid.y0, scale=100, nx=grid.nx, ny=grid.ny, nt=grid.nt)
    return cu.hotspot_clusters(significant, cells)


def label_cells_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of the fitted grid with the fitted profile's mixed-axis labels."""
    _, grid = _fitted(spark, tables_dir)
    if grid is None:
        return _no_rows(spark, "x bigint, y bigint, lat_cell bigint, lon_cell bigint")
    ids = spark.range(grid.nx * grid.ny)
    x, y = labels.cell_x(F.col("id"), grid.ny), labels.cell_y(F.col("id"), grid.ny)
    lat, lon = labels.fitted_grid_labels(x, y, F.lit(grid.x0), F.lit(grid.y0))
    return ids.select(x.alias("x"), y.alias("y"), lat.alias("lat_cell"), lon.alias("lon_cell"))


def hotspots_trips_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted profile's top 50 with its mixed-axis labels."""
    return hs.hotspots_fitted(pickups(spark, tables_dir))


def write_cells_text_console(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted-grid ranking as ``((lat_cell,lon_cell,t),z)`` lines, written
    as text in rank order and returned with their rank."""
    ranked = hotspots_trips_compat(spark, tables_dir)
    text = sinks.console_lines(ranked)
    path = scratch_path(spark, "console")
    sinks.write_text(text.orderBy("rank").coalesce(1), path)
    return text
