"""Whole jobs from raw trip CSV text to a written report.

Each job takes an input path of raw lines and, where it writes, an output
path. Headers and malformed lines are handled as in
:mod:`hotcube.sources.lines`; after parsing, the jobs reuse the operators of
the hot-spot plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcube.functions import binning, timesteps
from hotcube.grid import OPEN_ENVELOPE, STANDARD_GRID, STUDY_ENVELOPE, TOP_K, WIDE_ENVELOPE
from hotcube.operators import moments as mo
from hotcube.operators.cells import assign_cells, clip_to_grid, count_by_cell
from hotcube.operators.envelope import filter_envelope, inside
from hotcube.operators.neighborhood import scatter_sum
from hotcube.operators.ranking import busiest_cell, top_k
from hotcube.plans.hotspots import hotspots, hotspots_fitted
from hotcube.session import materialize
from hotcube.sources import lines as ln
from hotcube.sources import sinks


def raw_lines(spark: SparkSession, input_path: str, lines_format: str = "text"
              ) -> tuple[DataFrame, str | None]:
    """The lines under ``input_path`` and, for text files, their header.

    Text files are read once, without line numbers; the header is the first
    line of the first file, read on its own. A lines table carries its own
    numbering, and its header is looked up from its key columns later
    (``None`` here).
    """
    if lines_format == "text":
        return ln.read_text_lines(spark, input_path), ln.text_header(spark, input_path) or ""
    return ln.read_lines(spark, input_path, lines_format), None


def lines_points(spark: SparkSession, input_path: str, lines_format: str = "text") -> DataFrame:
    """Pickup points ``ts, lon, lat`` of the parseable lines under ``input_path``."""
    lines, header = raw_lines(spark, input_path, lines_format)
    return ln.drop_malformed(lines, header).select("ts", "lon", "lat")


def hotspot_report(spark: SparkSession, input_path: str, output_path: str,
                   lines_format: str = "text", k: int = TOP_K) -> DataFrame:
    """Raw lines to the ``k`` hottest cells by standard Gi*, written as a
    headerless CSV ``lat_cell,lon_cell,t,z``, best first.

    Returns the ranked rows ``rank, lat_cell, lon_cell, t, z``.
    """
    ranked = hotspots(lines_points(spark, input_path, lines_format), k=k)
    sinks.write_hotspots(ranked, output_path)
    return ranked


def hotspot_report_fitted(spark: SparkSession, input_path: str, output_path: str,
                          lines_format: str = "text", k: int = TOP_K) -> DataFrame:
    """Raw lines to the fitted profile's top ``k`` (fitted grid, its Gi*
    variant and labels), written as a headerless CSV ``lat_cell,lon_cell,t,z``."""
    ranked = hotspots_fitted(lines_points(spark, input_path, lines_format), k=k)
    sinks.write_hotspots(ranked, output_path)
    return ranked


def cube_summary(points: DataFrame) -> DataFrame:
    """Real-valued moments of the pickup cube on a grid fitted to the wide
    envelope: ``n, total, total_sq, mean, sd`` over occupied cells.

    The origin is the kept points' minimum: one aggregate of two columns,
    fetched as one row, so the binning pass reads it as literals. Points take
    their first closed cell, and the day of month is the time key.
    """
    kept = filter_envelope(points, WIDE_ENVELOPE)
    x0, y0 = kept.agg(F.min("lon"), F.min("lat")).first()
    cells = kept.select(binning.first_closed_index(F.col("lon"), F.lit(x0).cast("double")).alias("x"),
                        binning.first_closed_index(F.col("lat"), F.lit(y0).cast("double")).alias("y"),
                        F.dayofmonth("ts").cast("long").alias("t"))
    return mo.global_moments_real(count_by_cell(cells))


def cube_summary_job(spark: SparkSession, input_path: str, lines_format: str = "text") -> DataFrame:
    """:func:`cube_summary` of the parseable lines under ``input_path``."""
    return cube_summary(lines_points(spark, input_path, lines_format))


def densest_neighborhoods(points: DataFrame, k: int = TOP_K) -> DataFrame:
    """Grid cells ranked by the raw count of their 3 x 3 x 3 neighbourhood.

    Points are binned by floating-point floor division (a point on a grid
    line can fall either side) and kept only inside the
    standard grid. Result ``rank, x, y, t, local_sum``.
    """
    cells = clip_to_grid(assign_cells(filter_envelope(points, STUDY_ENVELOPE), STANDARD_GRID, "floor"))
    sums = scatter_sum(count_by_cell(cells), STANDARD_GRID)
    return top_k(sums, "local_sum", k).select("rank", "x", "y", "t", "local_sum")


def densest_neighborhoods_job(spark: SparkSession, input_path: str, output_path: str,
                              lines_format: str = "text", k: int = TOP_K) -> DataFrame:
    """:func:`densest_neighborhoods` of raw lines, written as one
    ``SpaceTimeValueTuple(x:X,y:Y,t:T,v:LOCAL_SUM)`` text record per cell in
    rank order."""
    ranked = materialize(densest_neighborhoods(lines_points(spark, input_path, lines_format), k))
    records = ranked.orderBy("rank").coalesce(1).select(
        "rank", F.format_string(sinks.RECORD_FORMAT, "x", "y", "t", "local_sum").alias("value"))
    sinks.write_text(records, output_path)
    return ranked


def peak_activity(lines: DataFrame, header: str | None = None) -> DataFrame:
    """The busiest 0.01-degree cell and day, from coordinates cut as text.

    Coordinates are cut to ``-73.99`` / ``40.7501`` widths, kept strictly
    inside the envelope, scaled to thousandths of a degree truncating toward
    zero and shifted to the envelope corner; ten thousandths make a cell.
    Result: one row ``x, y, t, v``; none without points. ``header`` defaults
    to the first line of ``lines``.
    """
    pts = filter_envelope(ln.truncated_points(lines, header=header), OPEN_ENVELOPE)
    fx = binning.to_fixed_point(F.col("lon")) + F.lit(74250)
    fy = binning.to_fixed_point(F.col("lat")) - F.lit(40500)
    cells = pts.select(binning.int_div(fx, 10).alias("x"), binning.int_div(fy, 10).alias("y"),
                       timesteps.day_of_month_step(F.col("ts")).alias("t"))
    return busiest_cell(count_by_cell(cells))


def row_counts(lines: DataFrame) -> DataFrame:
    """Lines surviving each cleaning stage, counted in one pass:
    ``lines, data_lines, parsed, kept_closed, kept_open, kept_wide``."""
    header = ln.first_line(lines)
    ok, _, lon, lat = ln.point_fields(F.col("head"))
    checked = ln.evaluate_once(ln.with_heads(lines, ["value"]), [], is_data=~F.col("value").eqNullSafe(header),
                               ok=ok, lon=lon, lat=lat)
    is_data = F.col("is_data")
    parsed = is_data & F.col("ok")
    lon, lat = F.col("lon"), F.col("lat")
    return checked.agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(is_data).cast("long").alias("data_lines"),
        F.count_if(parsed).cast("long").alias("parsed"),
        F.count_if(parsed & inside(lon, lat, STUDY_ENVELOPE)).cast("long").alias("kept_closed"),
        F.count_if(parsed & inside(lon, lat, OPEN_ENVELOPE)).cast("long").alias("kept_open"),
        F.count_if(parsed & inside(lon, lat, WIDE_ENVELOPE)).cast("long").alias("kept_wide"))


def peak_activity_job(spark: SparkSession, input_path: str, lines_format: str = "text") -> DataFrame:
    """:func:`peak_activity` of the lines under ``input_path``."""
    lines, header = raw_lines(spark, input_path, lines_format)
    return peak_activity(lines, header)
