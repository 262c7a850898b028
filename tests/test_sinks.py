"""Writers: plain-decimal scores that read back exactly, single ordered CSV
files, records, and replacement of the target on rerun."""

from __future__ import annotations

import os

import pytest
from hotcube.jobs import tallies as jt
from hotcube.jobs import trips as jy
from hotcube.sources import sinks

TRICKY = [31.72195043617353, 1e-05, 0.1 + 0.2, 12345678.9, 2.5e-09, -4.2e-4, 0.0, 1e20, 70.364244]


def test_hotspot_csv_round_trip(spark, sf001):
    rows = jy.write_hotspots_csv(spark, sf001).orderBy("line_no").collect()
    ranked = jy.hotspots_trips(spark, sf001).collect()
    assert [(r.lat_cell, r.lon_cell, r.t, r.z) for r in rows] == \
           [(r.lat_cell, r.lon_cell, r.t, r.z) for r in ranked]
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))


def test_empty_ranking_writes_an_empty_file(spark, scratch_dir):
    empty = spark.createDataFrame([], "rank bigint, lat_cell bigint, lon_cell bigint, t bigint, z double")
    out = os.path.join(scratch_dir, "empty-report")
    sinks.write_hotspots(empty, out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) <= 1 and all(os.path.getsize(os.path.join(out, f)) == 0 for f in parts)
    assert sinks.read_hotspots(spark, out).count() == 0


def test_records_round_trip(spark, sf001):
    lines = {r.value for r in jt.write_cells_text_records(spark, sf001).collect()}
    cube = {f"SpaceTimeValueTuple(x:{r.x},y:{r.y},t:{r.t},v:{r.v})" for r in jt.cube(spark, sf001).collect()}
    assert lines == cube


def test_console_lines(spark, sf001):
    rows = jy.write_cells_text_console(spark, sf001).orderBy("rank").collect()
    ranked = jy.hotspots_trips_compat(spark, sf001).collect()
    assert len(rows) == len(ranked)
    for line, r in zip(rows, ranked):
        head, z = line.value[2:-1].split("),")
        assert head == f"{r.lat_cell},{r.lon_cell},{r.t}" and float(z) == r.z


def test_write_cells_text_styles(spark, scratch_dir):
    cube = spark.createDataFrame([(1, 2, 3, 4), (0, 0, 30, 7)], "x bigint, y bigint, t bigint, v bigint")
    out = os.path.join(scratch_dir, "records-style")
    sinks.write_cells_text(cube, out, "records")
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["SpaceTimeValueTuple(x:0,y:0,t:30,v:7)", "SpaceTimeValueTuple(x:1,y:2,t:3,v:4)"]
    ranked = spark.createDataFrame([(2, 4075, -7398, 1, 1.5), (1, 4075, -7399, 13, 31.72195043617353)],
                                   "rank bigint, lat_cell bigint, lon_cell bigint, t bigint, z double")
    out = os.path.join(scratch_dir, "console-style")
    sinks.write_cells_text(ranked, out, "console")
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) == 1
    assert open(os.path.join(out, parts[0])).read().splitlines() == [
        "((4075,-7399,13),31.72195043617353)", "((4075,-7398,1),1.5)"]
