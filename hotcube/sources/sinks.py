"""Writers for results: headerless CSV, text records and tables.

Each writer replaces its target and lets a failed write fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotcube.functions.text import double_text

RECORD_FORMAT = "SpaceTimeValueTuple(x:%d,y:%d,t:%d,v:%d)"
CONSOLE_FORMAT = "((%d,%d,%d),%s)"
HOTSPOT_CSV_SCHEMA = "lat_cell bigint, lon_cell bigint, t bigint, z double"


def hotspot_csv_lines(ranked: DataFrame) -> DataFrame:
    """``rank, value`` with ``value = lat_cell,lon_cell,t,z``; ``z`` is plain
    decimal text that reads back to the same double."""
    line = F.concat_ws(",", F.col("lat_cell").cast("string"), F.col("lon_cell").cast("string"),
                       F.col("t").cast("string"), double_text(F.col("z")))
    return ranked.select("rank", line.alias("value"))


def write_hotspots(ranked: DataFrame, path: str) -> None:
    """Write a ranked top-k result as one headerless CSV file, best first.

    Only meant for bounded results (a top-k report): the rows are brought
    into one partition so the file is a single, ordered part file.
    """
    (hotspot_csv_lines(ranked).orderBy("rank").coalesce(1)
     .select("value").write.mode("overwrite").text(path))


def read_hotspots(spark: SparkSession, path: str) -> DataFrame:
    """Read a file written by :func:`write_hotspots` back, with 1-based
    line numbers. Reads one small file; the ordering window sees at most k rows."""
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("f"),
                   F.monotonically_increasing_id().alias("seq"),
                   F.from_csv("value", HOTSPOT_CSV_SCHEMA).alias("r")))
    order = Window.orderBy("f", "seq")
    return raw.select(F.row_number().over(order).cast("long").alias("line_no"),
                      "r.lat_cell", "r.lon_cell", "r.t", "r.z")


def cell_records(cube: DataFrame) -> DataFrame:
    """One ``SpaceTimeValueTuple(x:X,y:Y,t:T,v:V)`` text line per cell."""
    return cube.select(F.format_string(RECORD_FORMAT, "x", "y", "t", "v").alias("value"))


def console_lines(ranked: DataFrame) -> DataFrame:
    """``rank, value`` with ``value = ((lat_cell,lon_cell,t),z)``."""
    return ranked.select(
        "rank",
        F.format_string(CONSOLE_FORMAT, "lat_cell", "lon_cell", "t",
                        double_text(F.col("z"))).alias("value"))


def write_cells_text(df: DataFrame, path: str, style: str = "records") -> None:
    """Write cells as text lines, replacing the target.

    ``records``: one ``SpaceTimeValueTuple(x:X,y:Y,t:T,v:V)`` line per cube
    cell, in any order and any number of part files. ``console``: one
    ``((lat_cell,lon_cell,t),z)`` line per ranked cell, best first, in a
    single file (for bounded top-k results).
    """
    if style == "records":
        write_text(cell_records(df), path)
    elif style == "console":
        write_text(console_lines(df).orderBy("rank").coalesce(1), path)
    else:
        raise ValueError(f"unknown text style {style!r}")


def write_text(lines: DataFrame, path: str) -> None:
    """Write a ``value`` column as text part files, replacing the target."""
    lines.select("value").write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a result as a Parquet table, replacing the target."""
    df.write.mode("overwrite").parquet(path)
