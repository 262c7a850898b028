"""Loading raw trip CSV once into a clean point table, with a quarantine for bad
lines and a report of what became of every file's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.grid import STUDY_ENVELOPE, Envelope
from hotcube.operators.envelope import inside
from hotcube.session import discard, materialize, scratch_path
from hotcube.sources import lines as ln

FATES = ["headers", "malformed", "outside", "loaded"]


def line_fates(lines: DataFrame, env: Envelope = STUDY_ENVELOPE) -> DataFrame:
    """``file_name, line_no, value, fate, ts, lon, lat`` for every line, each
    parsed once. ``fate`` is one of :data:`FATES`; only malformed lines keep
    their text, and only loaded ones have a point."""
    ok, ts, lon, lat = ln.point_fields(F.col("head"))
    keep = ["file_name", "line_no", "value"]
    header = ln.first_line(lines)
    parsed = ln.evaluate_once(ln.with_heads(lines, keep), keep, ok=ok, ts=ts, lon=lon, lat=lat)
    fate = (F.when(F.col("value").eqNullSafe(header), "headers").when(~F.col("ok"), "malformed")
            .when(F.coalesce(inside(F.col("lon"), F.col("lat"), env), F.lit(False)), "loaded").otherwise("outside"))
    of = lambda wanted, column: F.when(F.col("fate") == wanted, F.col(column)).alias(column)
    return parsed.withColumn("fate", fate).select(
        "file_name", "line_no", of("malformed", "value"), "fate", of("loaded", "ts"), of("loaded", "lon"), of("loaded", "lat"))


def load_trips(spark: SparkSession, input_path: str, points_path: str, quarantine_path: str,
               lines_format: str = "text", env: Envelope = STUDY_ENVELOPE) -> DataFrame:
    """Load the lines under ``input_path`` and return ``file_name, lines, headers,
    malformed, outside, loaded``: one row per file, each line counted once.

    ``points_path`` gets one row ``ts, lon, lat`` per loaded line, partitioned by
    ``pickup_date``; ``quarantine_path`` gets the malformed lines unchanged, with
    file name and line number. Both are replaced as a whole, so a second run of
    the same input leaves the same content. The header is the first line of the
    first file; its copies are removed wherever they stand.

    The text is read and parsed once, into a narrow table in the checkpoint
    folder that is removed again at the end. Points are dealt by date into files
    of even size: dates with few points share a task, large ones are split.
    """
    staging = scratch_path(spark, "loading")
    line_fates(ln.read_lines(spark, input_path, lines_format), env).write.parquet(staging)
    staged = spark.read.parquet(staging)
    points = (staged.where(F.col("fate") == "loaded")
              .select("ts", "lon", "lat", F.to_date("ts").alias("pickup_date")).hint("rebalance", "pickup_date"))
    (points.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("pickup_date").parquet(points_path))
    (staged.where(F.col("fate") == "malformed").select("file_name", "line_no", "value")
     .write.mode("overwrite").parquet(quarantine_path))
    counts = [F.count_if(F.col("fate") == fate).cast("long").alias(fate) for fate in FATES]
    report = materialize(staged.groupBy("file_name").agg(F.count(F.lit(1)).cast("long").alias("lines"), *counts))
    discard(spark, staging)
    return report
