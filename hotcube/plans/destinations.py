"""Where the trips that start in the hot spots end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotcube.functions import binning, labels
from hotcube.grid import STANDARD_GRID, STUDY_ENVELOPE, Envelope, Grid
from hotcube.operators.cells import assign_cells
from hotcube.operators.envelope import filter_envelope, inside
from hotcube.sources.trips import DROPOFF, PICKUP


def hotspot_destinations(trips: DataFrame, ranked: DataFrame, grid: Grid = STANDARD_GRID,
                         env: Envelope = STUDY_ENVELOPE) -> DataFrame:
    """``rank, lat_cell, lon_cell, t, to_lat_cell, to_lon_cell, trips, share``:
    for each hot spot of ``ranked`` (a top-k of ``rank, lat_cell, lon_cell, t``)
    the cells where its trips end.

    ``share`` is taken of all trips that start in the hot spot. Trips that end
    outside ``env`` or without a known place have no row but count in it, so
    a hot spot's shares add up to at most 1. The dropoff time plays no part.

    The trips are read once and meet the few hot spots in a broadcast join;
    counts are combined within each task, so a hub with a third of all trips
    ships no more rows than any other hot spot.
    """
    hot = ranked.select("rank", "lat_cell", "lon_cell", "t", (F.col("lon_cell") - grid.label_x0).alias("x"),
                        (F.col("lat_cell") - grid.label_y0).alias("y"))
    started, from_lon, from_lat = PICKUP
    _, lon, lat = DROPOFF
    x, y = binning.exact_cells(F.col(lon), F.col(lat), grid)
    known = inside(F.col(lon), F.col(lat), env)
    to_lat, to_lon = labels.standard_labels(y=F.when(known, y), x=F.when(known, x), grid=grid)
    starts = assign_cells(filter_envelope(trips.select(started, from_lon, from_lat, lon, lat), env, from_lon, from_lat),
                          grid, ts=started, lon=from_lon, lat=from_lat)
    spot = ["rank", "lat_cell", "lon_cell", "t"]
    ends = (starts.join(F.broadcast(hot), ["x", "y", "t"])
            .groupBy(*spot, to_lat.alias("to_lat_cell"), to_lon.alias("to_lon_cell"))
            .agg(F.count(F.lit(1)).cast("long").alias("trips")))
    of_spot = F.sum("trips").over(Window.partitionBy("rank"))
    return ends.withColumn("share", F.col("trips") / of_spot).where(F.col("to_lat_cell").isNotNull())
