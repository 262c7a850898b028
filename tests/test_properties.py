"""Laws that hold on real tables: totals are preserved, the different ways
of summing neighbourhoods agree, ids round-trip, and partitioning does not
change results."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from hotcube.grid import STANDARD_GRID
from hotcube.jobs import tallies as jt
from hotcube.jobs import trips as jy
from hotcube.operators import cells as cl
from hotcube.operators import neighborhood as nb
from hotcube.operators.fit import all_cells, first_cells, fit_grid
from hotcube.plans import hotspots as hs
from hotcube.sources.tallies import cube_from_tallies
from hotcube.sources.trips import trip_points


def test_cube_total_equals_kept_points(spark, sf001):
    kept = jy.kept_pickups(spark, sf001).count()
    assert jy.count_cells(spark, sf001).agg(F.sum("v")).first()[0] == kept


def test_tally_merge_counts_a_retried_split_once(spark):
    rows = [(1, 0, 0, 0, 5), (1, 0, 0, 0, 5), (2, 0, 0, 0, 3), (2, 1, 0, 0, 1), (2, 1, 0, 0, 1)]
    tallies = spark.createDataFrame(rows, "split_id bigint, x bigint, y bigint, t bigint, v bigint")
    got = {(r.x, r.y, r.t): r.v for r in cube_from_tallies(tallies).collect()}
    assert got == {(0, 0, 0): 8, (1, 0, 0): 1}


def test_unclipped_scatter_is_27_times_the_total(spark, sf001):
    total = jt.cube(spark, sf001).agg(F.sum("v")).first()[0]
    assert jt.scatter_sum(spark, sf001).agg(F.sum("local_sum")).first()[0] == 27 * total


def test_gather_scatter_and_windows_agree(spark, sf001):
    cube = cl.clip_to_grid(jt.cube(spark, sf001), STANDARD_GRID)
    scatter = {(r.x, r.y, r.t): r.local_sum for r in nb.neighborhood_sum_standard(cube).collect()}
    gathered = {(r.x, r.y, r.t): r.local_sum
                for r in nb.gather_sum(cube, nb.neighbors_standard(cube)).collect()}
    assert scatter == gathered
    # Three one-axis window sums over the dense grid equal the 3 x 3 x 3 sum.
    dense = cl.grid_cells_with_time(cube).select("x", "y", "t", "v")
    s1 = dense.withColumn("s", F.sum("v").over(Window.partitionBy("y", "t").orderBy("x").rangeBetween(-1, 1)))
    s2 = s1.withColumn("s", F.sum("s").over(Window.partitionBy("x", "t").orderBy("y").rangeBetween(-1, 1)))
    s3 = s2.withColumn("s", F.sum("s").over(Window.partitionBy("x", "y").orderBy("t").rangeBetween(-1, 1)))
    windowed = {(r.x, r.y, r.t): r.s for r in s3.where(F.col("v") > 0).collect()}
    assert windowed == scatter


def test_cell_ids_round_trip(spark, sf001):
    rows = jy.cell_ids(spark, sf001).collect()
    ids = [r.cell_id for r in rows]
    assert len(ids) == len(set(ids))
    assert all(0 <= r.cell_id < 2200 and (r.cell_id // 40, r.cell_id % 40) == (r.x, r.y) for r in rows)


def test_points_on_lines_match_two_or_four_closed_cells(spark, sf001):
    kept = jy.kept_pickups(spark, sf001)
    grid = fit_grid(kept)
    first = first_cells(kept, grid).select("lon", "lat", F.col("cell_id").alias("first_id")).distinct()
    every = all_cells(kept, grid).select("lon", "lat", "cell_id").distinct()
    per_point = every.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n"), F.min("cell_id").alias("least"))
    joined = per_point.join(first, ["lon", "lat"])
    assert joined.where(~F.col("n").isin(1, 2, 4)).count() == 0
    assert joined.where(F.col("least") != F.col("first_id")).count() == 0


def test_repartitioning_does_not_change_the_ranking(spark, sf001):
    trips = jy.trips(spark, sf001)
    a = hs.hotspots(trip_points(trips)).collect()
    b = hs.hotspots(trip_points(trips.repartition(7, "payment_type"))).collect()
    assert a == b


def test_approximate_count_within_five_percent(spark, sf001):
    exact = jy.count_cells(spark, sf001).count()
    approx = jy.approx_occupied_cells(spark, sf001).first().occupied_cells
    assert abs(approx - exact) <= 0.05 * exact


def test_grid_cells_cover_the_grid_once(spark, sf001):
    rows = jt.grid_cells(spark, sf001).collect()
    assert len(rows) == 2200 and len({(r.x, r.y) for r in rows}) == 2200
    total = cl.clip_to_grid(jt.cube(spark, sf001)).agg(F.sum("v")).first()[0]
    assert sum(r.v for r in rows) == total


def test_significant_cells_are_the_scored_map_above_196(spark, sf001):
    scored = jy.hotspot_map(spark, sf001)
    assert scored.count() == 68200
    sig = jy.significant_cells(spark, sf001)
    assert sig.count() == scored.where(F.col("z") >= 1.96).count()
