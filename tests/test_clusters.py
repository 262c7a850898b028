"""Connected hot-spot clusters against a brute-force union-find."""

from __future__ import annotations

import itertools
import random

from hotcube.grid import STANDARD_GRID, Grid
from hotcube.jobs import trips as jy
from hotcube.operators.components import connected_components
from hotcube.operators.fit import fit_grid
from hotcube.plans.clusters import cluster_summary, hotspot_clusters


def brute_force(cells, grid):
    code = {c: (c[0] * grid.ny + c[1]) * grid.nt + c[2] for c in cells}
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for a, b in itertools.combinations(cells, 2):
        if all(abs(p - q) <= 1 for p, q in zip(a, b)):
            parent[find(a)] = find(b)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    out = {}
    for members in groups.values():
        least = min(code[m] for m in members)
        for m in members:
            out[m] = (least, len(members))
    return out


def test_clusters_match_union_find(spark):
    grid = Grid(x0=0.0, y0=0.0, scale=100, nx=12, ny=9, nt=6)
    rng = random.Random(7)
    cells = sorted({(rng.randrange(12), rng.randrange(9), rng.randrange(6)) for _ in range(120)})
    # A long snake and an isolated cell make the propagation take several rounds.
    cells = sorted(set(cells) | {(i, 0, i % 2) for i in range(12)} | {(11, 8, 5)})
    df = spark.createDataFrame([(x, y, t, 2.5) for x, y, t in cells], "x bigint, y bigint, t bigint, z double")
    got = {(r.x, r.y, r.t): (r.cluster_id, r.cluster_size) for r in hotspot_clusters(df, grid).collect()}
    assert got == brute_force(cells, grid)


def test_components_of_a_path_converge(spark):
    n = 40
    nodes = spark.range(n).select("id")
    pairs = spark.createDataFrame([(i, i + 1) for i in range(n - 1) if i != 19], "a bigint, b bigint")
    comp = {r.id: r.component for r in connected_components(nodes, pairs).collect()}
    assert comp == {i: (0 if i < 20 else 20) for i in range(n)}


def test_clusters_on_real_scores(spark, sf001):
    sig = jy.significant_cells(spark, sf001).collect()
    cells = [(r.x, r.y, r.t) for r in sig]
    got = {(r.x, r.y, r.t): (r.cluster_id, r.cluster_size)
           for r in jy.hotspot_clusters(spark, sf001).collect()}
    assert got == brute_force(cells, STANDARD_GRID)


def test_cluster_summary_matches_the_cells(spark, sf001):
    rows = jy.hotspot_clusters(spark, sf001).collect()
    summary = {r.cluster_id: r for r in cluster_summary(spark.createDataFrame(rows)).collect()}
    groups = {}
    for r in rows:
        groups.setdefault(r.cluster_id, []).append(r)
    assert summary.keys() == groups.keys()
    for cid, members in groups.items():
        s = summary[cid]
        assert s.cells == len(members) == members[0].cluster_size
        assert s.days == len({m.t for m in members})
        assert (s.first_day, s.last_day) == (min(m.t for m in members), max(m.t for m in members))
        assert (s.west, s.east) == (min(m.x for m in members) - 7425, max(m.x for m in members) - 7425)
        assert (s.south, s.north) == (min(m.y for m in members) + 4050, max(m.y for m in members) + 4050)
        best = max(members, key=lambda m: (m.z, -m.x, -m.y, -m.t))
        assert (s.peak_lat_cell, s.peak_lon_cell, s.peak_t, s.peak_z) == (best.y + 4050, best.x - 7425, best.t, best.z)


def test_fitted_clusters_match_union_find(spark, sf001):
    rows = jy.hotspot_clusters_fitted(spark, sf001).collect()
    grid = fit_grid(jy.kept_pickups(spark, sf001))
    cells = [(r.x, r.y, r.t) for r in jy.getis_ord_compat(spark, sf001).collect()
             if r.z is not None and r.z >= 1.96]
    assert cells
    expected = brute_force(cells, Grid(x0=grid.x0, y0=grid.y0, scale=100, nx=grid.nx, ny=grid.ny, nt=31))
    assert {(r.x, r.y, r.t): (r.cluster_id, r.cluster_size) for r in rows} == expected
