"""Structured Streaming versions of the count cube and the hot-spot ranking.

All three jobs read trip files as a stream, bin pickups exactly as the batch
plans do, and keep per-cell counts in Spark's state store. The state is
bounded by the grid (at most one entry per cell, or per cell and open day),
not by the number of trips, and it lives in the checkpoint folder, so a
stopped job resumes without losing or recounting rows.

* :func:`cell_counts_stream` keeps the count cube current, late rows included.
  Each micro-batch appends the cells whose counts changed to an epoch folder
  of a changelog, with a periodic snapshot of the whole cube;
  :func:`read_cell_counts` resolves the latest count per cell from the last
  snapshot and the changes after it. A replayed epoch rewrites its own
  folders, so the sink is idempotent.
* :func:`hotspots_stream` re-scores the whole (bounded) cube after every
  micro-batch and writes the current top 50 as that epoch's snapshot.
* :func:`daily_hotspots_stream` closes a day once the watermark passes it,
  drops rows later than the lateness limit, and appends that day's spatial
  hot spots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from hotcube.grid import STANDARD_GRID, STUDY_ENVELOPE, TOP_K, Grid
from hotcube.operators.cells import CUBE_KEYS, count_by_cell
from hotcube.operators.getis_ord import getis_ord_by_step
from hotcube.operators.ranking import top_k_per_group
from hotcube.plans.hotspots import hotspots_from_cube, standard_cells
from hotcube.session import materialize
from hotcube.sources.trips import trip_points


def read_trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """Trip records from Parquet files in the folder ``source``, as a stream.

    ``file_glob`` limits the files taken (``yellow_trips*.parquet``, say).
    The schema is taken from the files once, so the stream never infers it
    per batch. Files are picked up in the order they appear.
    """
    options = {"pathGlobFilter": file_glob} if file_glob else {}
    schema = spark.read.options(**options).parquet(source).schema
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _epoch_path(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch}"


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start the stream. With ``available_now`` it processes what is there,
    stops and raises any failure; otherwise it keeps running on the default
    trigger and the caller owns the returned handle."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def cell_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       grid: Grid = STANDARD_GRID, available_now: bool = True,
                       max_files_per_trigger: int | None = None, file_glob: str | None = None,
                       snapshot_every: int = 100) -> StreamingQuery:
    """Maintain the pickup count cube of the trips arriving under ``source``.

    No watermark: a trip counts however late it arrives. The cells whose
    counts changed in micro-batch N go to ``sink/changes/epoch=N``; every
    ``snapshot_every`` batches the resolved cube (at most one row per grid
    cell) is also written to ``sink/snapshots/epoch=N``, so readers only
    combine the latest snapshot with the changes after it. A replayed batch
    rewrites its own folders, so the sink stays idempotent.
    """
    trips = read_trip_stream(spark, source, max_files_per_trigger, file_glob)
    counts = count_by_cell(standard_cells(trip_points(trips), grid, STUDY_ENVELOPE))

    def write_changes(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(_epoch_path(f"{sink}/changes", epoch))
        if epoch > 0 and epoch % snapshot_every == 0:
            current = read_cell_counts(batch.sparkSession, sink)
            current.write.mode("overwrite").parquet(_epoch_path(f"{sink}/snapshots", epoch))

    return _run(counts.writeStream.outputMode("update").foreachBatch(write_changes),
                checkpoint, available_now)


def _read_epochs(spark: SparkSession, folder: str) -> DataFrame | None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    exists = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return spark.read.parquet(folder) if exists else None


def read_cell_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The current count cube ``x, y, t, v`` of a :func:`cell_counts_stream`
    sink: the latest snapshot, updated by the changes written after it."""
    changes = _read_epochs(spark, f"{sink}/changes")
    snapshots = _read_epochs(spark, f"{sink}/snapshots")
    rows = changes
    if snapshots is not None:
        latest = snapshots.agg(F.max("epoch")).first()[0]
        base = snapshots.where(F.col("epoch") == latest)
        later = changes.where(F.col("epoch") > latest)
        rows = base.select(*CUBE_KEYS, "v", "epoch").unionByName(later.select(*CUBE_KEYS, "v", "epoch"))
    if rows is None:
        return spark.createDataFrame([], "x bigint, y bigint, t bigint, v bigint")
    return rows.groupBy(*CUBE_KEYS).agg(F.max_by("v", "epoch").cast("long").alias("v"))


def hotspots_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    grid: Grid = STANDARD_GRID, k: int = TOP_K, available_now: bool = True,
                    max_files_per_trigger: int | None = None, file_glob: str | None = None
                    ) -> StreamingQuery:
    """Keep the top ``k`` standard Gi* hot spots current as trips arrive.

    The streaming aggregate hands every micro-batch the whole cube (at most
    one row per grid cell); it is scored like the batch plan and the ranking
    is written to ``sink/epoch=N``.
    """
    trips = read_trip_stream(spark, source, max_files_per_trigger, file_glob)
    counts = count_by_cell(standard_cells(trip_points(trips), grid, STUDY_ENVELOPE))

    def write_ranking(batch: DataFrame, epoch: int) -> None:
        hotspots_from_cube(materialize(batch), grid, k).write.mode("overwrite").parquet(_epoch_path(sink, epoch))

    return _run(counts.writeStream.outputMode("complete").foreachBatch(write_ranking),
                checkpoint, available_now)


def read_latest(spark: SparkSession, sink: str) -> DataFrame:
    """The newest epoch of a snapshot sink, without its ``epoch`` column.

    The newest epoch is found first, so the read is a literal partition
    filter and older epoch folders are pruned, not scanned.
    """
    snap = spark.read.parquet(sink)
    latest = snap.agg(F.max("epoch")).first()[0]
    return snap.where(F.col("epoch") == F.lit(latest)).drop("epoch")


def wall_clock_instant(ts: Column) -> Column:
    """A ``timestamp`` at the same wall-clock reading as a ``timestamp_ntz``,
    independent of the session time zone (watermarks need ``timestamp``)."""
    seconds = (F.unix_date(F.to_date(ts)).cast("long") * F.lit(86400)
               + F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60) + F.second(ts))
    return F.timestamp_seconds(seconds)


def daily_hotspots_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          lateness: str = "1 day", grid: Grid = STANDARD_GRID, k: int = TOP_K,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          file_glob: str | None = None) -> StreamingQuery:
    """Emit each day's top ``k`` spatial hot spots once the day is closed.

    A day closes when the watermark (latest pickup seen minus ``lateness``)
    passes its end; rows that arrive later are dropped. Each closed day is
    scored on its own ``nx x ny`` grid with 3 x 3 neighbourhoods and written
    once to ``sink/epoch=N``: ``day, rank, x, y, lat_cell, lon_cell, v,
    local_sum, w, z``.
    """
    trips = read_trip_stream(spark, source, max_files_per_trigger, file_glob)
    cells = standard_cells(trip_points(trips), grid, STUDY_ENVELOPE).withColumn(
        "event_time", wall_clock_instant(F.col("ts")))
    per_day = (cells.withWatermark("event_time", lateness)
               .groupBy(F.window("event_time", "1 day").alias("day_window"), "x", "y")
               .agg(F.count(F.lit(1)).cast("long").alias("v")))
    day_grid = grid.with_time_steps(1)

    def write_days(batch: DataFrame, epoch: int) -> None:
        # Scoring reads the closed days more than once; the state store is read once.
        cube = materialize(batch.select(F.to_date(F.col("day_window.start")).alias("day"), "x", "y",
                                        F.lit(0).cast("long").alias("t"), "v"))
        scored = getis_ord_by_step(cube, day_grid, "day")
        best = top_k_per_group(scored.where(F.col("z").isNotNull()), ["day"], "z", k, ties=("x", "y"))
        lat = F.lit(grid.label_y0) + F.col("y")
        lon = F.lit(grid.label_x0) + F.col("x")
        (best.select("day", "rank", "x", "y", lat.cast("long").alias("lat_cell"),
                     lon.cast("long").alias("lon_cell"), "v", "local_sum", "w", "z")
         .write.mode("overwrite").parquet(_epoch_path(sink, epoch)))

    return _run(per_day.writeStream.outputMode("append").foreachBatch(write_days),
                checkpoint, available_now)


def read_appended(spark: SparkSession, sink: str) -> DataFrame:
    """Every epoch of an append sink, without the ``epoch`` column."""
    return spark.read.parquet(sink).drop("epoch")
