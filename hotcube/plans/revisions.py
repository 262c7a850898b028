"""Daily hot spots of a feed whose records arrive late: what was published when a
day closed, and what the day looks like once every record is in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotcube.functions import labels
from hotcube.grid import STANDARD_GRID, TOP_K, Grid
from hotcube.operators.getis_ord import getis_ord_by_step
from hotcube.plans.hotspots import standard_cells
from hotcube.session import materialize


def closing_times(arrivals: DataFrame, lateness: str = "1 day") -> DataFrame:
    """``day, closed_at``: when each day of ``arrivals`` (``arrived_at, ts``)
    closed, null while it is open.

    A day closes with the first record whose pickup is at least ``lateness``
    after the day's end, whatever day that pickup belongs to; this is how a
    stream's watermark closes its windows. One row per day leaves the first
    aggregate, so the ordered window over them is small at any input size.
    """
    day = lambda ts: F.unix_date(F.to_date(ts))
    firsts = materialize(arrivals.groupBy(day(F.col("ts")).alias("day"), day(F.col("ts") - F.expr(f"interval {lateness}")).alias("passed"))
                         .agg(F.min("arrived_at").alias("first")))
    marks = firsts.select(F.col("passed").alias("day"), "first", F.lit(False).alias("own")).union(
        firsts.select("day", F.lit(None).cast("timestamp_ntz"), F.lit(True)).distinct())
    later = Window.orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    return (marks.withColumn("closed_at", F.min("first").over(later)).where("own")
            .select(F.date_from_unix_date("day").alias("day"), "closed_at"))


def daily_scores(cube: DataFrame, grid: Grid = STANDARD_GRID, k: int = TOP_K) -> DataFrame:
    """``day, x, y, z, rank`` for every cell of every day in ``cube`` (``day, x,
    y, v``): its spatial Gi* within the day, ranked down to ``k``."""
    cube = cube.select("day", "x", "y", F.lit(0).cast("long").alias("t"), "v")
    scored = getis_ord_by_step(cube, grid.with_time_steps(1), "day")
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc_nulls_last("z"), "x", "y")).cast("long")
    return scored.select("day", "x", "y", "z", F.when(F.col("z").isNotNull() & (place <= k), place).alias("rank"))


def hotspot_revisions(feed: DataFrame, lateness: str = "1 day", grid: Grid = STANDARD_GRID,
                      k: int = TOP_K) -> DataFrame:
    """How each closed day's published top ``k`` changes once late records count.

    ``feed`` holds ``arrived_at, ts, lon, lat``. Result ``day, lat_cell, lon_cell,
    old_rank, new_rank, old_z, new_z, late``: one row per cell in the old or the
    new list of a day, unchanged ones included. ``late`` counts the cell's own
    points that arrived after the day had closed and were left out of the old
    list. Records that arrive in the same second as the closing one still count.
    """
    cells = standard_cells(feed, grid)
    closed = F.broadcast(closing_times(cells.select("arrived_at", "ts"), lateness).where("closed_at is not null"))
    counts = materialize(cells.withColumn("day", F.to_date("ts")).join(closed, "day").groupBy("day", "x", "y").agg(
        F.count(F.lit(1)).cast("long").alias("v"), F.count_if(F.col("arrived_at") > F.col("closed_at")).cast("long").alias("late")))
    new = daily_scores(counts, grid, k).withColumnsRenamed({"z": "new_z", "rank": "new_rank"})
    in_time = counts.select("day", "x", "y", (F.col("v") - F.col("late")).alias("v")).where("v > 0")
    old = daily_scores(in_time, grid, k).withColumnsRenamed({"z": "old_z", "rank": "old_rank"})
    keys = ["day", "x", "y"]
    listed = new.join(old, keys, "left").where("old_rank is not null or new_rank is not null")
    lat, lon = labels.standard_labels(F.col("x"), F.col("y"), grid)
    return listed.join(counts.select(*keys, "late"), keys, "left").select(
        "day", lat.alias("lat_cell"), lon.alias("lon_cell"), "old_rank", "new_rank", "old_z", "new_z",
        F.coalesce("late", F.lit(0)).cast("long").alias("late"))
