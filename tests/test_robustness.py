"""Counts beyond 64-bit squares, odd lines and files, and where state may live."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hotcube import session
from hotcube.grid import STANDARD_GRID
from hotcube.jobs import streams
from hotcube.operators.getis_ord import getis_ord_fitted
from hotcube.operators.ranking import top_k
from hotcube.plans.hotspots import hotspots_from_cube
from hotcube.plans.reports import densest_neighborhoods_job, peak_activity_job

CUBE = "x bigint, y bigint, t bigint, v bigint"
GOOD = "1,2029-01-03 08:00:00,2029-01-03 08:10:00,1,2.5,-73.985123,40.750456,1,N"


def table(spark, *values):
    rows = [("f.csv", i, v) for i, v in enumerate(("VendorID,head", *values), 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_four_billion_points_in_a_cell_rank_first(spark):
    cube = spark.createDataFrame([(10, 10, 5, 4_000_000_000), (30, 20, 9, 7)], CUBE)
    best = hotspots_from_cube(cube, STANDARD_GRID, 30).collect()
    assert len(best) == 30 and best[0]["z"] > 0
    assert {(r["lat_cell"], r["lon_cell"]) for r in best[:18]} <= {
        (4050 + y, -7425 + x) for x in (9, 10, 11) for y in (9, 10, 11)}


def test_four_billion_points_score_in_the_fitted_profile(spark):
    cube = spark.createDataFrame([(10, 10, 5, 4_000_000_000), *((i, 20, 9, 7) for i in range(1, 40))], CUBE)
    grid = SimpleNamespace(xc=50, ny=40, nt=31)
    scored = getis_ord_fitted(cube, grid).orderBy(F.desc_nulls_last("z")).first()
    assert (scored["x"], scored["v"]) == (10, 4_000_000_000) and scored["z"] > 0


def test_top_k_skips_nan(spark):
    df = spark.createDataFrame([(1, 0, 0, float("nan")), (2, 0, 0, 3.0), (3, 0, 0, None), (4, 0, 0, 5.0)], "x int, y int, t int, z double")
    assert [(r["x"], r["rank"]) for r in top_k(df, "z", 2).collect()] == [(4, 1), (2, 2)]


@pytest.mark.parametrize("texts, points", [(["", "head\n" + GOOD + "\n"], 1), ([""], 0)])
def test_text_jobs_accept_empty_files(spark, tmp_path, texts, points):
    for i, text in enumerate(texts):
        (tmp_path / f"part-{i}.csv").write_text(text)
    assert peak_activity_job(spark, str(tmp_path)).count() == points
    found = densest_neighborhoods_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert (found.count() > 0) == (points > 0)
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    trips = spark.read.parquet(f"{sf0001}/yellow_trips.parquet")
    trips.repartition(3).write.parquet(str(tmp_path / "yellow_trips.parquet"))
    one, parts = (streams.cell_counts_stream(spark, d) for d in (sf0001, str(tmp_path)))
    assert one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty()
    assert streams.hotspots_stream(spark, str(tmp_path)).count() == 50


def test_state_needs_a_shared_folder_on_a_cluster(spark, monkeypatch):
    class Context:
        master = "spark://somewhere:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext, _jsc = Context, spark._jsc
        conf = type("Conf", (), {"get": staticmethod(lambda key, default=None: {"spark.sql.warehouse.dir": "file:/made/up"}.get(key, default))})

    with pytest.raises(RuntimeError, match="local to each machine"):
        session.checkpoint_root(Session)
    monkeypatch.setattr(Context, "master", "local[2]")
    assert session.checkpoint_root(Session) == "file:/made/up/_hotcube"
