"""Hand-computed cases for binning, neighbourhoods, moments and Gi*."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hotcube.functions import binning, labels
from hotcube.grid import FINE_GRID, STANDARD_GRID, STUDY_ENVELOPE, WIDE_ENVELOPE, Envelope, Grid
from hotcube.operators import moments as mo
from hotcube.operators.cells import decode_cell_ids
from hotcube.operators import neighborhood as nb
from hotcube.operators.fit import FittedGrid
from hotcube.operators.getis_ord import getis_ord_fitted, getis_ord_standard

CUBE = "x bigint, y bigint, t bigint, v bigint"


def test_single_spike_scores_by_position(spark):
    # One cell of a 3 x 3 x 3 grid holds 27 points: n = 27, m = 1, S = sqrt(26),
    # L = 27 everywhere and z = sqrt((27 - W) / W).
    grid = Grid(x0=0.0, y0=0.0, scale=100, nx=3, ny=3, nt=3)
    cube = spark.createDataFrame([(1, 1, 1, 27)], CUBE)
    rows = getis_ord_standard(cube, grid).collect()
    assert len(rows) == 27
    by_w = {}
    for r in rows:
        assert r.local_sum == 27
        by_w.setdefault(r.w, set()).add(None if r.z is None else round(r.z, 6))
    assert by_w == {8: {1.541104}, 12: {1.118034}, 18: {0.707107}, 27: {None}}
    counts = {w: sum(1 for r in rows if r.w == w) for w in by_w}
    assert counts == {8: 8, 12: 12, 18: 6, 27: 1}


def _slab(spark):
    rows = [(x, y, t, 50 if (x, y, t) == (4, 1, 1) else 1)
            for x in range(8) for y in range(3) for t in range(3)]
    return spark.createDataFrame(rows, CUBE)


def test_wide_slab_fitted_profile(spark):
    # 72 cells of 1 with one of 50, on a fitted grid with xc = 8, yc = 3:
    # n = 72, m = 1, S = sqrt(34); the west-edge rule treats (1, 1, 1) as an edge.
    grid = FittedGrid(x0=-74.25, y0=40.5, max_lon=-74.18, max_lat=40.52, xc=8, yc=3)
    got = {(r.x, r.y, r.t): r for r in getis_ord_fitted(_slab(spark), grid).collect()}
    expected = {(4, 1, 1): (27, 76, 2.038131), (4, 0, 0): (12, 61, 2.657398),
                (4, 2, 2): (27, 61, 1.414214), (0, 0, 0): (8, 8, 0.0),
                (1, 1, 1): (18, 18, 0.0), (2, 1, 1): (27, 27, 0.0)}
    for cell, (w, local_sum, z) in expected.items():
        r = got[cell]
        assert (r.w, r.local_sum) == (w, local_sum), cell
        assert r.z == pytest.approx(z, abs=1e-6), cell
    m = mo.global_moments_fitted(_slab(spark)).first()
    assert (m.n, m.m, m.sq_div_n) == (72, 1, 35)
    assert m.s == pytest.approx(math.sqrt(34))


def test_wide_slab_real_moments(spark):
    r = mo.global_moments_real(_slab(spark)).first()
    assert r.n == 72
    assert r.mean == pytest.approx(1.680556, abs=1e-6)
    assert r.sd == pytest.approx(5.734463, abs=1e-6)


def test_fitted_neighbourhood_gather_equals_scatter(spark):
    cube = _slab(spark).where(~((F.col("x") == 3) & (F.col("t") == 0)))
    pairs = nb.neighbors_fitted(cube, xc=8, ny=4, nt=31)
    gathered = {(r.x, r.y, r.t): r.local_sum for r in nb.gather_sum(cube, pairs).collect()}
    scattered = {(r.x, r.y, r.t): r.local_sum
                 for r in nb.neighborhood_sum_fitted(cube, xc=8, ny=4, nt=31).collect()}
    assert gathered == scattered
    sizes = {(r.x, r.y, r.t): r.w for r in nb.neighbor_count_fitted(cube, 8, 4, 31).collect()}
    listed = {}
    for r in pairs.collect():
        listed[(r.x, r.y, r.t)] = listed.get((r.x, r.y, r.t), 0) + 1
    assert sizes == listed


@pytest.mark.parametrize("lat, exact, floor_rule, first_closed", [
    (40.5, 0, 0, 0), (40.505, 0, 0, 0), (40.51, 1, 0, 0), (40.52, 2, 2, 2),
    (40.75, 25, 25, 24), (40.9, 39, 39, 39)])
def test_grid_line_rules(spark, lat, exact, floor_rule, first_closed):
    df = spark.createDataFrame([(lat,)], "lat double")
    row = df.select(
        binning.exact_index(F.col("lat"), 40.5, 100, 40).alias("exact"),
        binning.floor_index(F.col("lat"), 40.5, 0.01).alias("floor"),
        binning.first_closed_index(F.col("lat"), 40.5).alias("closed")).first()
    assert (row.exact, row.floor, row.closed) == (exact, floor_rule, first_closed)


def test_labels_of_an_off_diagonal_cell(spark):
    df = spark.createDataFrame([(46, 14)], "x bigint, y bigint")
    lat, lon = labels.standard_labels(F.col("x"), F.col("y"), STANDARD_GRID)
    flat, flon = labels.fitted_grid_labels(F.col("x"), F.col("y"), F.lit(-74.25), F.lit(40.5))
    row = df.select(lat.alias("a"), lon.alias("b"), flat.alias("c"), flon.alias("d")).first()
    assert (row.a, row.b) == (4064, -7379)
    assert (row.c, row.d) == (4095, -7410)


def test_constant_counts_give_no_scores(spark):
    grid = Grid(x0=0.0, y0=0.0, scale=100, nx=2, ny=2, nt=2)
    cube = spark.createDataFrame([(x, y, t, 3) for x in range(2) for y in range(2) for t in range(2)], CUBE)
    assert all(r.z is None for r in getis_ord_standard(cube, grid).collect())


def test_fixed_point_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-73.9901,), (40.7509,), (float("nan"),), (None,)], "c double")
    got = [r.fp for r in df.select(binning.to_fixed_point(F.col("c")).alias("fp")).collect()]
    assert got == [-73990, 40750, None, None]


def test_snapping_outward(spark):
    df = spark.createDataFrame([(-74.2412,), (-73.70,), (40.5,)], "c double")
    got = df.select(binning.snap_down(F.col("c")).alias("lo"), binning.snap_up(F.col("c")).alias("hi")).collect()
    assert [(r.lo, r.hi) for r in got] == [(-7425, -7424), (-7370, -7370), (4050, 4050)]


def test_grid_covering_an_envelope():
    assert Grid.covering(STUDY_ENVELOPE) == STANDARD_GRID
    assert Grid.covering(STUDY_ENVELOPE, scale=1000) == FINE_GRID
    assert (Grid.covering(WIDE_ENVELOPE).nx, Grid.covering(WIDE_ENVELOPE).ny) == (105, 40)
    odd = Grid.covering(Envelope(-74.2412, 40.5004, -73.7001, 40.8999))
    assert (odd.x0, odd.y0, odd.nx, odd.ny) == (-74.25, 40.5, 55, 40)


def test_cell_ids_decode(spark):
    ids = spark.createDataFrame([(0,), (1854,), (2199,)], "cell_id bigint")
    got = [(r.cell_id, r.x, r.y) for r in decode_cell_ids(ids).collect()]
    assert got == [(0, 0, 0), (1854, 46, 14), (2199, 54, 39)]
