"""Binning rules on generated coordinates, grid lines included, against the
same arithmetic done in Python (IEEE doubles behave the same on both)."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hotcube.functions import binning

LON = st.one_of(st.floats(min_value=-74.25, max_value=-73.70, allow_nan=False),
                st.integers(min_value=0, max_value=55).map(lambda i: round(-74.25 + i * 0.01, 2)))
LAT = st.one_of(st.floats(min_value=40.50, max_value=40.90, allow_nan=False),
                st.integers(min_value=0, max_value=40).map(lambda i: round(40.5 + i * 0.01, 2)))


def q(c: float) -> int:
    return math.floor(c * 1e9 + 0.5)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(LON, LAT), min_size=1, max_size=200))
def test_rules_match_python_arithmetic(spark, points):
    df = spark.createDataFrame(points, "lon double, lat double")
    rows = df.select(
        "lon", "lat",
        binning.exact_index(F.col("lon"), -74.25, 100, 55).alias("ex"),
        binning.exact_index(F.col("lat"), 40.5, 100, 40).alias("ey"),
        binning.floor_index(F.col("lon"), -74.25, 0.01).alias("fx"),
        binning.first_closed_index(F.col("lat"), 40.5).alias("cy"),
        binning.to_fixed_point(F.col("lon")).alias("fp")).collect()
    for r in rows:
        assert r.ex == min((q(r.lon) - q(-74.25)) // 10_000_000, 54)
        assert r.ey == min((q(r.lat) - q(40.5)) // 10_000_000, 39)
        assert r.fx == math.floor((r.lon - (-74.25)) / 0.01)
        assert r.cy == max(math.ceil((r.lat - 40.5) * 100.0) - 1, 0)
        assert r.fp == math.trunc(r.lon * 1000.0)
        assert 0 <= r.ex <= 54 and 0 <= r.ey <= 39
