"""Degenerate inputs: nothing inside the envelope, dirty coordinates, months
folding onto days, and the typed CSV reader.

The trip rows below are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hotcube.grid import OPEN_ENVELOPE, STANDARD_GRID
from hotcube.jobs import trips as jy
from hotcube.operators import moments as mo
from hotcube.operators.cells import assign_cells
from hotcube.operators.envelope import filter_envelope
from hotcube.plans import hotspots as hs
from hotcube.sources.trips import DROPOFF, TRIP_SCHEMA, read_trips, trip_points

POINTS = "ts timestamp_ntz, lon double, lat double"


def points(spark, rows):
    return spark.createDataFrame(rows, POINTS)


def test_no_point_in_the_envelope(spark):
    outside = points(spark, [(dt.datetime(2029, 1, 5, 8), 0.0, 0.0),
                             (dt.datetime(2029, 1, 5, 8), float("nan"), 40.7),
                             (dt.datetime(2029, 1, 5, 8), None, None)])
    assert hs.hotspots(outside).count() == 0
    assert hs.hotspots_fitted(outside).count() == 0
    assert hs.hotspots_fitted(outside).columns == ["rank", "x", "y", "lat_cell", "lon_cell", "t", "z"]
    scored = hs.hotspot_map(outside).collect()
    assert len(scored) == STANDARD_GRID.n_cells
    assert all(r.z is None and r.v == 0 and r.local_sum == 0 for r in scored)
    m = mo.global_moments_standard(hs.standard_cube(outside)).first()
    assert (m.n, m.total, m.total_sq, m.mean, m.sd) == (68200, 0, 0, 0.0, 0.0)
    assert mo.global_moments_fitted(hs.standard_cube(outside)).count() == 0
    r = mo.global_moments_real(hs.standard_cube(outside)).first()
    assert (r.n, r.total, r.mean, r.sd) == (0, 0, None, None)


def test_edges_and_dirty_coordinates(spark):
    rows = [(dt.datetime(2029, 1, 15, 8), -74.25, 40.5),     # south-west corner: kept, cell (0, 0)
            (dt.datetime(2029, 1, 15, 8), -73.70, 40.9),     # north-east corner: kept, last cell
            (dt.datetime(2029, 1, 15, 8), -73.699999, 40.6),  # just east: dropped
            (dt.datetime(2029, 1, 15, 8), 40.75, -73.98),    # swapped axes: dropped
            (dt.datetime(2029, 1, 15, 8), 73.98, 40.75),     # sign lost: dropped
            (dt.datetime(2029, 2, 15, 8), -73.98, 40.75)]    # another month folds onto day 14
    cells = assign_cells(filter_envelope(points(spark, rows)))
    got = sorted((r.x, r.y, r.t) for r in cells.collect())
    assert got == [(0, 0, 14), (27, 25, 14), (54, 39, 14)]  # -73.98 lies on a grid line: upper cell


def test_open_envelope_drops_edges(spark):
    rows = [(dt.datetime(2029, 1, 1), -74.25, 40.6), (dt.datetime(2029, 1, 1), -74.0, 40.6)]
    assert filter_envelope(points(spark, rows), OPEN_ENVELOPE).count() == 1


def test_dropoffs_ignore_rows_without_a_dropoff(spark, sf0001, tmp_path):
    trips = jy.trips(spark, sf0001)
    ended = F.col("vendorid") == 1
    trips.where(ended).write.parquet(str(tmp_path / "ended" / "yellow_trips.parquet"))
    open_ended = trips.withColumn("tpep_dropoff_datetime", F.when(ended, F.col("tpep_dropoff_datetime")))
    open_ended.write.parquet(str(tmp_path / "all" / "yellow_trips.parquet"))
    found, expected = (jy.hotspots_dropoff(spark, str(tmp_path / d)).orderBy("rank").collect() for d in ("all", "ended"))
    assert len(found) == 50 and found == expected


def test_persistence_of_hand_made_hot_cells(spark):
    days = {(3, 4): [2, 3, 4, 9, 10], (7, 1): [0], (7, 2): [5, 7, 9]}
    rows = [(x, y, 4050 + y, x - 7425, t) for (x, y), hot in days.items() for t in hot]
    found = hs.hotspot_persistence(spark.createDataFrame(rows, "x long, y long, lat_cell long, lon_cell long, t long"))
    assert sorted(tuple(r)[-3:] for r in found.collect()) == [(1, 1, 0), (3, 1, 5), (5, 3, 2)]


def test_csv_trips_read_with_the_fixed_schema(spark, sf0001, scratch_dir):
    folder = os.path.join(scratch_dir, "trips-csv")
    trips = jy.trips(spark, sf0001)
    (trips.write.mode("overwrite").option("header", "true")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(folder))
    back = read_trips(spark, folder, fmt="csv")
    assert back.schema == TRIP_SCHEMA
    assert hs.hotspots(trip_points(back)).collect() == hs.hotspots(trip_points(trips)).collect()
