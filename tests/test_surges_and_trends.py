"""Surges, trends, confidence levels, loading and revisions against plain
versions that follow their definitions step by step."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hotcube.grid import STANDARD_GRID, Grid
from hotcube.jobs import streams as js
from hotcube.jobs import trips as jy
from hotcube.plans import loading, revisions, surges, trends
from hotcube.sources.trips import trip_points
from hotcube.streaming import cells as st
from tests.compare import assert_same_rows
from tests.test_streaming import move_in

CUBE = "x bigint, y bigint, t bigint, v bigint"


def plain_surges(cube: dict, grid: Grid, k: int = 50) -> list[tuple]:
    """Score every window of the grid, then take them greedily."""
    total = sum(cube.values())
    of_place, of_day = Counter(), Counter()
    for (x, y, t), v in cube.items():
        of_place[x, y] += v
        of_day[t] += v
    near = lambda i, n: range(max(i - 1, 0), min(i + 2, n))
    scored = []
    for x in range(grid.nx):
        for y in range(grid.ny):
            place = sum(of_place[a, b] for a in near(x, grid.nx) for b in near(y, grid.ny))
            for t in range(grid.nt):
                seen = sum(cube.get((a, b, c), 0) for a in near(x, grid.nx) for b in near(y, grid.ny) for c in near(t, grid.nt))
                expected = place * sum(of_day[c] for c in near(t, grid.nt)) / total
                if seen > expected:
                    rest = (total - seen) * math.log((total - seen) / (total - expected)) if seen < total else 0.0
                    scored.append((seen * math.log(seen / expected) + rest, x, y, t, seen, expected))
    scored.sort(key=lambda r: (-r[0], *r[1:4]))
    kept: list[tuple] = []
    for row in scored:
        if len(kept) < k and all(max(abs(a - b) for a, b in zip(row[1:4], other[1:4])) > 2 for other in kept):
            kept.append(row)
    return [(i, x, y, t, seen, expected, score) for i, (score, x, y, t, seen, expected) in enumerate(kept, 1)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_surges_are_the_greedy_choice(spark, request, tables):
    folder = request.getfixturevalue(tables)
    cube = {(r.x, r.y, r.t): r.v for r in jy.count_cells(spark, folder).collect()}
    expected = [(i, 4050 + y, x - 7425, t, *rest) for i, x, y, t, *rest in plain_surges(cube, STANDARD_GRID)]
    assert_same_rows([tuple(r) for r in jy.surge_report(spark, folder).collect()], expected, ordered=True)


def test_surges_break_ties_by_position_and_cover_few_windows(spark):
    # Equal spikes on an even floor: all windows around them tie in pairs.
    grid = Grid(x0=0.0, y0=0.0, scale=100, nx=12, ny=9, nt=6)
    cube = {(x, y, t): 40 if (x % 6, y % 4, t) in ((2, 2, 2), (5, 0, 4)) else 1
            for x in range(12) for y in range(9) for t in range(6)}
    df = spark.createDataFrame([(*key, v) for key, v in cube.items()], CUBE)
    for k in (3, 50):
        got = surges.keep_apart(surges.surge_windows(df, grid), k).select("rank", "x", "y", "t", "observed", "expected", "score")
        assert_same_rows([tuple(r) for r in got.collect()], plain_surges(cube, grid, k), ordered=True)


def test_surges_without_points(spark):
    assert surges.surge_report(spark.createDataFrame([], "ts timestamp_ntz, lon double, lat double")).collect() == []


def test_trend_follows_the_order_of_days(spark):
    series = [[1.0, 2.0, 3.0, 4.0], [4.0, 3.0, 2.0, 1.0], [1.0, 1.0, 2.0, 2.0], [5.0, 5.0, 5.0, 5.0], []]
    s, z = trends.mann_kendall(F.col("a"))
    got = [tuple(r) for r in spark.createDataFrame([(a,) for a in series], "a array<double>").select(s, z).collect()]
    # Four values without ties have variance 4 * 3 * 13 / 18; two pairs of equal ones take off 2 * 2 * 9 / 18.
    plain, tied = math.sqrt(156 / 18), math.sqrt(120 / 18)
    assert_same_rows(got, [(6, 5 / plain), (-6, -5 / plain), (4, 3 / tied), (0, None), (0, None)], ordered=True)


def test_reversed_days_negate_the_trend(spark, sf0001):
    scored = jy.hotspot_map(spark, sf0001)
    there = {(r.x, r.y): (r.s, r.trend_z) for r in trends.hotspot_trends(scored).collect()}
    back = trends.hotspot_trends(scored.withColumn("t", 30 - F.col("t"))).collect()
    assert len(there) == STANDARD_GRID.nx * STANDARD_GRID.ny
    assert all(r.s == -there[r.x, r.y][0] and r.trend_z == pytest.approx(-there[r.x, r.y][1]) for r in back)


def plain_levels(scores: list[float | None]) -> list[int]:
    """Sort all p-values and find the last that passes, level by level."""
    p = [math.erfc(abs(z) / math.sqrt(2)) if z is not None else None for z in scores]
    ordered, levels = sorted(x for x in p if x is not None), [0] * len(p)
    for confidence, share in ((90, 0.10), (95, 0.05), (99, 0.01)):
        passed = [x for i, x in enumerate(ordered, 1) if x <= share * i / len(p)]
        levels = [confidence if passed and x is not None and x <= passed[-1] else level for x, level in zip(p, levels)]
    return [-level if z is not None and z < 0 else level for z, level in zip(scores, levels)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_confidence_levels(spark, request, tables):
    rows = jy.hotspot_confidence(spark, request.getfixturevalue(tables)).collect()
    assert len(rows) == STANDARD_GRID.n_cells
    assert [r.level for r in rows] == plain_levels([r.z for r in rows])
    assert {r.level for r in rows} >= {0, 99}


def test_confidence_levels_of_made_up_scores(spark):
    # Cold and hot scores, ties, missing ones, and sets in which nothing is significant.
    for scores in ([-4.0, -3.0, 2.2, 2.2, 2.5, 0.1, None, 1.9, 6.0, 1.7], [0.5, -0.2, None], [None, None], [3.1] * 4):
        df = spark.createDataFrame([(i, 0, 0, 0, 0, z) for i, z in enumerate(scores)],
                                   "x bigint, y bigint, t bigint, lat_cell bigint, lon_cell bigint, z double")
        got = trends.hotspot_confidence(df, len(scores)).orderBy("x").collect()
        assert [r.level for r in got] == plain_levels(scores)


def test_shares_of_destinations(spark, sf001):
    shares = jy.hotspot_destinations(spark, sf001).groupBy("rank").agg(F.sum("share").alias("s")).collect()
    assert shares and all(0 < r.s <= 1 + 1e-12 for r in shares)


def replayed(rows) -> dict:
    """Late pickups per day and cell, from reading the feed in order of arrival."""
    by_second = defaultdict(list)
    for arrived, ts, x, y in rows:
        by_second[arrived].append((ts, x, y))
    latest, late, seen = dt.datetime.min + dt.timedelta(days=2), Counter(), set()
    for arrived in sorted(by_second):
        for ts, x, y in by_second[arrived]:
            seen.add(ts.date())
            if latest - dt.timedelta(days=1) >= dt.datetime.combine(ts.date(), dt.time()) + dt.timedelta(days=1):
                late[ts.date(), x, y] += 1
        latest = max(latest, *(ts for ts, _, _ in by_second[arrived]))
    closed = {d for d in seen if latest - dt.timedelta(days=1) >= dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1)}
    return {"late": late, "closed": closed}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_revisions_leave_out_what_came_after_the_close(spark, request, tables):
    folder = request.getfixturevalue(tables)
    feed = trip_points(spark.read.parquet(f"{folder}/trip_feed.parquet"), keep=["arrived_at"])
    cells = revisions.standard_cells(feed).select("arrived_at", "ts", "x", "y").collect()
    expected = replayed([tuple(r) for r in cells])
    got = js.hotspot_revisions(spark, folder).collect()
    assert {r.day for r in got} <= expected["closed"]
    assert all(r.late == expected["late"][r.day, r.lon_cell + 7425, r.lat_cell - 4050] for r in got)
    assert any(r.late for r in got)
    with_late = {day for day, _, _ in expected["late"]}
    assert all((r.old_rank, r.old_z) == (r.new_rank, r.new_z) for r in got if r.day not in with_late)


def test_old_lists_are_what_the_daily_stream_published(spark, scratch_dir):
    # A feed made up for this test: one file per hour of arrival, some pickups days late.
    rows = [(dt.datetime(2029, 1, day, 12), dt.datetime(2029, 1, day, 9), -74.0 + 0.01 * (i % 4), 40.7 + 0.01 * (i % day))
            for day in range(1, 7) for i in range(3 * day)]
    rows += [(dt.datetime(2029, 1, 5, 13), dt.datetime(2029, 1, day, 20), -73.9, 40.8) for day in (1, 2, 4) for _ in range(9)]
    feed = spark.createDataFrame(rows, "arrived_at timestamp_ntz, tpep_pickup_datetime timestamp_ntz, "
                                       "pickup_longitude double, pickup_latitude double")
    base = os.path.join(scratch_dir, "feed")
    for i, arrived in enumerate(sorted({r[0] for r in rows})):
        feed.where(F.col("arrived_at") == F.lit(arrived)).drop("arrived_at").coalesce(1).write.parquet(f"{base}/stage-{i}")
        move_in(f"{base}/stage-{i}", f"{base}/source")
        st.daily_hotspots_stream(spark, f"{base}/source", f"{base}/days", f"{base}/state")
    published = {(r.day, r.lat_cell, r.lon_cell): (r.rank, r.z) for r in st.read_appended(spark, f"{base}/days").collect()}
    revised = revisions.hotspot_revisions(trip_points(feed, keep=["arrived_at"])).collect()
    old = {(r.day, r.lat_cell, r.lon_cell): (r.old_rank, r.old_z) for r in revised if r.old_rank}
    assert old.keys() == published.keys() and len(old) > 100
    assert all(old[k][0] == published[k][0] and old[k][1] == pytest.approx(published[k][1]) for k in old)
    assert sum(r.late for r in revised) == 18
