"""Gi* against a direct evaluation of its formula, cell by cell, on small
random cubes made up for these tests (including empty days, a lone cell
and one very hot cell)."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from hotcube.grid import Grid
from hotcube.operators.fit import FittedGrid
from hotcube.operators.getis_ord import getis_ord_fitted, getis_ord_standard
from hotcube.plans.hotspots import hotspots_from_cube, rank_standard

CUBE = "x bigint, y bigint, t bigint, v bigint"


def random_cube(seed, nx, ny, nt, fill):
    rng = random.Random(seed)
    cube = {}
    for x, y, t in itertools.product(range(nx), range(ny), range(nt)):
        if rng.random() < fill:
            cube[(x, y, t)] = rng.choice([1, 1, 2, 3, 5, 40])
    hot = (rng.randrange(nx), rng.randrange(ny), rng.randrange(nt))
    cube[hot] = 1000
    return cube


def standard_expected(cube, nx, ny, nt):
    n = nx * ny * nt
    total = sum(cube.values())
    mean = total / n
    var = sum(v * v for v in cube.values()) / n - mean * mean
    sd = math.sqrt(var) if var > 0 else 0.0
    out = {}
    for x, y, t in itertools.product(range(nx), range(ny), range(nt)):
        hood = [(x + a, y + b, t + c) for a, b, c in itertools.product((-1, 0, 1), repeat=3)
                if 0 <= x + a < nx and 0 <= y + b < ny and 0 <= t + c < nt]
        w = len(hood)
        local = sum(cube.get(h, 0) for h in hood)
        frac = (n * w - w * w) / (n - 1)
        z = (local - mean * w) / (sd * math.sqrt(frac)) if sd > 0 and frac > 0 else None
        out[(x, y, t)] = (cube.get((x, y, t), 0), local, w, z)
    return out


def fitted_expected(cube, xc, ny, nt):
    n = len(cube)
    m = sum(cube.values()) // n
    sq = sum(v * v for v in cube.values()) // n
    s = math.sqrt(sq - m * m)
    out = {}
    for (x, y, t), v in cube.items():
        kept = []
        for a, b, c in itertools.product((-1, 0, 1), repeat=3):
            if a == -1 and ((x == 0 and y == 0) or (y > 0 and x * ny + y < xc)):
                continue
            if b == -1 and y == 0:
                continue
            if not 0 <= t + c <= nt - 1:
                continue
            kept.append((x + a, y + b, t + c))
        w = len(kept)
        local = sum(cube.get(k, 0) for k in kept)
        r = (n * w - w * w) // (n - 1) if n > 1 else 0
        z = (local - m * w) / (s * math.sqrt(r)) if s > 0 and r > 0 else None
        out[(x, y, t)] = (v, local, w, z)
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("seed, nx, ny, nt, fill", [(1, 4, 3, 5, 0.3), (2, 6, 2, 3, 0.8), (3, 3, 5, 4, 0.05)])
def test_standard_scores_match_the_formula(spark, seed, nx, ny, nt, fill):
    cube = random_cube(seed, nx, ny, nt, fill)
    grid = Grid(x0=0.0, y0=0.0, scale=100, nx=nx, ny=ny, nt=nt)
    df = spark.createDataFrame([(x, y, t, v) for (x, y, t), v in cube.items()], CUBE)
    got = {(r.x, r.y, r.t): (r.v, r.local_sum, r.w, r.z) for r in getis_ord_standard(df, grid).collect()}
    expected = standard_expected(cube, nx, ny, nt)
    assert got.keys() == expected.keys()
    for cell, (v, local, w, z) in expected.items():
        gv, gl, gw, gz = got[cell]
        assert (gv, gl, gw) == (v, local, w), cell
        assert close(gz, z), (cell, gz, z)


@pytest.mark.parametrize("seed, xc, yc, nt, fill", [(4, 5, 3, 31, 0.08), (5, 3, 6, 31, 0.1), (6, 8, 2, 31, 0.05)])
def test_fitted_scores_match_the_formula(spark, seed, xc, yc, nt, fill):
    # Points never reach the padding column and row, so cells lie below xc, yc.
    cube = random_cube(seed, xc, yc, nt, fill)
    grid = FittedGrid(x0=-74.25, y0=40.5, max_lon=-74.2, max_lat=40.55, xc=xc, yc=yc)
    df = spark.createDataFrame([(x, y, t, v) for (x, y, t), v in cube.items()], CUBE)
    got = {(r.x, r.y, r.t): (r.v, r.local_sum, r.w, r.z) for r in getis_ord_fitted(df, grid).collect()}
    expected = fitted_expected(cube, xc, grid.ny, nt)
    assert got.keys() == expected.keys()
    for cell, (v, local, w, z) in expected.items():
        gv, gl, gw, gz = got[cell]
        assert (gv, gl, gw) == (v, local, w), cell
        assert close(gz, z), (cell, gz, z)


@pytest.mark.parametrize("seed, nx, ny, nt, fill, k", [(7, 4, 3, 5, 0.3, 5), (8, 5, 4, 6, 0.02, 50), (9, 6, 6, 6, 0.5, 10)])
def test_sparse_ranking_equals_dense_ranking(spark, seed, nx, ny, nt, fill, k):
    """The ranking may skip cells with empty neighbourhoods only when they
    cannot reach the top k; either way it equals ranking every cell."""
    cube = random_cube(seed, nx, ny, nt, fill)
    grid = Grid(x0=0.0, y0=0.0, scale=100, nx=nx, ny=ny, nt=nt)
    df = spark.createDataFrame([(x, y, t, v) for (x, y, t), v in cube.items()], CUBE)
    got = [tuple(r) for r in hotspots_from_cube(df, grid, k).collect()]
    dense = [tuple(r) for r in rank_standard(getis_ord_standard(df, grid), grid, k).collect()]
    assert got == dense
    assert len(got) == min(k, sum(1 for v in standard_expected(cube, nx, ny, nt).values() if v[3] is not None))


def test_sparse_ranking_on_a_large_grid(spark):
    """Few cells of a large grid have counts nearby: the shortcut is taken and
    agrees with dense scoring."""
    grid = Grid(x0=0.0, y0=0.0, scale=100, nx=300, ny=30, nt=31)
    cube = random_cube(11, 20, 10, 5, 0.4)
    df = spark.createDataFrame([(x + 100, y + 10, t + 10, v) for (x, y, t), v in cube.items()], CUBE)
    got = [tuple(r) for r in hotspots_from_cube(df, grid, 20).collect()]
    dense = [tuple(r) for r in rank_standard(getis_ord_standard(df, grid), grid, 20).collect()]
    assert got == dense and len(got) == 20
