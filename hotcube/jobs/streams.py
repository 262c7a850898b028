"""Ready-made jobs for trips that keep arriving: streams over the ``yellow_trips``
table of a folder, and the revision of daily lists over its ``trip_feed``.

Each stream reads the table's files until all available rows are processed,
keeping its state and output below the session's checkpoint folder, and
returns the result table as it stands afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.plans import revisions
from hotcube.session import scratch_path
from hotcube.sources.trips import trip_points
from hotcube.streaming import cells as st


def trips_path(tables_dir: str) -> str:
    """A pattern that matches the table alone, be it one file or a folder of them."""
    return f"{tables_dir}/yellow_trips.parque[t]"


def cell_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trips into the count cube; late rows count. Returns the cube."""
    run = scratch_path(spark, "cell-counts-stream")
    st.cell_counts_stream(spark, trips_path(tables_dir), f"{run}/counts", f"{run}/state")
    return st.read_cell_counts(spark, f"{run}/counts")


def hotspots_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trips, re-ranking the top 50 after each micro-batch. Returns
    the latest ranking."""
    run = scratch_path(spark, "hotspots-stream")
    st.hotspots_stream(spark, trips_path(tables_dir), f"{run}/rankings", f"{run}/state")
    return st.read_latest(spark, f"{run}/rankings")


def daily_hotspots_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trips and emit each day's top 50 once a one-day watermark
    closes it. Returns every day emitted."""
    run = scratch_path(spark, "daily-hotspots-stream")
    st.daily_hotspots_stream(spark, trips_path(tables_dir), f"{run}/days", f"{run}/state")
    return st.read_appended(spark, f"{run}/days")


def hotspot_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each closed day's published hot spots change once the records that
    arrived after its close are counted."""
    feed = spark.read.parquet(f"{tables_dir}/trip_feed.parquet")
    return revisions.hotspot_revisions(trip_points(feed, keep=["arrived_at"]))
