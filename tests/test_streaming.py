"""Streaming jobs end where the batch jobs end, and resume after a stop
without losing or recounting rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hotcube.jobs import trips as jy
from hotcube.operators.getis_ord import getis_ord_by_step
from hotcube.operators.ranking import top_k_per_group
from hotcube.grid import STANDARD_GRID
from hotcube.plans.hotspots import standard_cells
from hotcube.sources.trips import trip_points
from hotcube.streaming import cells as st


def split_trips(spark, tables_dir, folder, parts=4):
    """Write the trip table as ``parts`` files, the rows' order kept."""
    trips = jy.trips(spark, tables_dir).withColumn("_i", F.monotonically_increasing_id())
    bounds = trips.agg(F.min("_i"), F.max("_i")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for p in range(parts):
        lo = bounds[0] + p * step
        chunk = trips.where((F.col("_i") >= lo) & (F.col("_i") < lo + step)).drop("_i")
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"stage-{p}"))
    return [os.path.join(folder, f"stage-{p}") for p in range(parts)]


def move_in(stage, source):
    os.makedirs(source, exist_ok=True)
    for name in os.listdir(stage):
        if name.endswith(".parquet"):
            os.rename(os.path.join(stage, name), os.path.join(source, f"{os.path.basename(stage)}-{name}"))


def test_counts_and_ranking_resume_after_stop(spark, sf0001, scratch_dir):
    base = os.path.join(scratch_dir, "stream")
    stages = split_trips(spark, sf0001, base)
    source = os.path.join(base, "source")
    for stage in stages[:2]:
        move_in(stage, source)
    st.cell_counts_stream(spark, source, f"{base}/counts", f"{base}/counts-state", max_files_per_trigger=1,
                          snapshot_every=2)
    st.hotspots_stream(spark, source, f"{base}/ranking", f"{base}/ranking-state", max_files_per_trigger=1)
    for stage in stages[2:]:
        move_in(stage, source)
    # Second run: same checkpoints, only the new files are read.
    st.cell_counts_stream(spark, source, f"{base}/counts", f"{base}/counts-state", max_files_per_trigger=1,
                          snapshot_every=2)
    assert os.path.isdir(os.path.join(base, "counts", "snapshots"))
    st.hotspots_stream(spark, source, f"{base}/ranking", f"{base}/ranking-state", max_files_per_trigger=1)
    counts = {(r.x, r.y, r.t): r.v for r in st.read_cell_counts(spark, f"{base}/counts").collect()}
    batch = {(r.x, r.y, r.t): r.v for r in jy.count_cells(spark, sf0001).collect()}
    assert counts == batch
    ranking = st.read_latest(spark, f"{base}/ranking").orderBy("rank").collect()
    assert [tuple(r) for r in ranking] == [tuple(r) for r in jy.hotspots_trips(spark, sf0001).collect()]


def test_daily_hotspots_close_days_once(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "daily")
    st.daily_hotspots_stream(spark, sf0001, f"{out}/days", f"{out}/state",
                             file_glob="yellow_trips.parquet")
    got = st.read_appended(spark, f"{out}/days")
    assert got.groupBy("day", "rank").count().where("count > 1").count() == 0
    # One batch holds every row, so nothing is late: each closed day equals
    # the batch computation of that day.
    cells = standard_cells(trip_points(jy.trips(spark, sf0001))).withColumn("day", F.to_date("ts"))
    cube = (cells.groupBy("day", "x", "y").agg(F.count(F.lit(1)).cast("long").alias("v"))
            .withColumn("t", F.lit(0).cast("long")))
    scored = getis_ord_by_step(cube, STANDARD_GRID.with_time_steps(1), "day")
    best = top_k_per_group(scored.where(F.col("z").isNotNull()), ["day"], "z", 50, ties=("x", "y"))
    closed_days = [r.day for r in got.select("day").distinct().collect()]
    assert closed_days
    expected = {(r.day, r.rank, r.x, r.y, r.v, r.local_sum, r.w, round(r.z, 9))
                for r in best.where(F.col("day").isin(closed_days)).collect()}
    actual = {(r.day, r.rank, r.x, r.y, r.v, r.local_sum, r.w, round(r.z, 9)) for r in got.collect()}
    assert actual == expected


def test_daily_stream_drops_rows_later_than_the_limit(spark, scratch_dir):
    # Pickups made up for this test: a first file with days 1-5, then a late
    # file with more pickups for day 1 (far behind the watermark) and day 8.
    base = os.path.join(scratch_dir, "late")
    source = os.path.join(base, "source")
    schema = "tpep_pickup_datetime timestamp_ntz, pickup_longitude double, pickup_latitude double"

    def trips_file(rows, name):
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(base, name))
        move_in(os.path.join(base, name), source)

    first = [(dt.datetime(2029, 1, d, 9, m), -73.985 + 0.01 * (m % 3), 40.755 + 0.01 * (m % 2))
             for d in range(1, 6) for m in range(d * 4)]
    first += [(dt.datetime(2029, 1, d, 10), -74.10, 40.60) for d in range(1, 6)]
    trips_file(first, "stage-a")
    st.daily_hotspots_stream(spark, source, f"{base}/days", f"{base}/state", max_files_per_trigger=1)
    late = [(dt.datetime(2029, 1, 1, 12), -74.10, 40.60)] * 30 + [(dt.datetime(2029, 1, 8, 9), -73.9, 40.7)]
    trips_file(late, "stage-b")
    st.daily_hotspots_stream(spark, source, f"{base}/days", f"{base}/state", max_files_per_trigger=1)
    got = st.read_appended(spark, f"{base}/days").where(F.col("day") == dt.date(2029, 1, 1))
    by_cell = {(r.x, r.y): r.v for r in got.collect()}
    # Day 1 was closed by the first file; the 30 late pickups at
    # (-74.10, 40.60) arrived after that and are not counted.
    assert by_cell, "day 1 was not emitted"
    assert by_cell[(15, 10)] == 1
    assert sum(by_cell.values()) == 5
