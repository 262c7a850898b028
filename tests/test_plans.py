"""Physical plans: filters reach the scan, only needed columns are read, no
Python runs per row, no cross product, and top-k never sorts everything."""

from __future__ import annotations

from hotcube.grid import STANDARD_GRID
from hotcube.jobs import tallies as jt
from hotcube.jobs import trips as jy
from hotcube.operators.envelope import filter_envelope
from hotcube.operators.getis_ord import getis_ord_sparse, getis_ord_standard
from hotcube.operators.moments import standard_moments
from hotcube.plans import hotspots as hs
from hotcube.sources.trips import trip_points

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_count_scan_is_pruned_and_filtered(spark, sf001):
    cube = hs.standard_cube(jy.pickups(spark, sf001))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        text = plan(cube)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    for f in ("GreaterThanOrEqual(pickup_longitude,-74.25)", "LessThanOrEqual(pickup_longitude,-73.7)",
              "GreaterThanOrEqual(pickup_latitude,40.5)", "LessThanOrEqual(pickup_latitude,40.9)"):
        assert f in pushed, pushed
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.count(":") == 3, schema  # time, longitude, latitude only
    assert "partial_count" in text
    assert not any(f in text for f in FORBIDDEN)


def rankings(spark, tables_dir):
    """The top-k plans of a ranking, before its few rows are saved: from cells
    with counts nearby, and from every cell."""
    cube = jt.cube(spark, tables_dir)
    moments = standard_moments(cube)
    return [hs.rank_standard(getis_ord_sparse(cube, STANDARD_GRID, moments)),
            hs.rank_standard(getis_ord_standard(cube, STANDARD_GRID, moments))]


def test_scoring_plan_has_no_cross_product_or_python(spark, sf001):
    for df in (*rankings(spark, sf001), jy.hotspots_trips(spark, sf001), jt.getis_ord_standard(spark, sf001),
               jy.getis_ord_compat(spark, sf001), jy.hotspot_map(spark, sf001)):
        text = plan(df)
        assert not any(f in text for f in FORBIDDEN), text


def test_top_k_is_a_bounded_sort(spark, sf001):
    for df in rankings(spark, sf001):
        text = plan(df)
        assert "TakeOrderedAndProject" in text
        assert "Sort [" not in text.split("TakeOrderedAndProject")[1]


def test_tally_merge_spreads_a_hot_cell(spark, sf001):
    """The raw tallies are shuffled on split and cell, never on the cell
    alone; only per-task partial sums are shuffled on the cell."""
    df = jt.cube(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    exchanges = [line for line in final.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2, final
    assert any("split_id" in e for e in exchanges), final
    assert "partial_sum" in final


def test_envelope_filter_keeps_every_column(spark, sf001):
    trips = jy.trips(spark, sf001)
    kept = filter_envelope(trips, lon="pickup_longitude", lat="pickup_latitude")
    assert kept.columns == trips.columns
    assert trip_points(kept).columns == ["ts", "lon", "lat"]
