"""Command line: run the whole jobs on files.

    python -m hotcube report   --input CSV_DIR --output OUT_DIR [--profile standard|fitted]
    python -m hotcube summary  --input CSV_DIR
    python -m hotcube densest  --input CSV_DIR --output OUT_DIR
    python -m hotcube peak     --input CSV_DIR
    python -m hotcube load     --input CSV_DIR --output POINTS_DIR --quarantine BAD_LINES_DIR
    python -m hotcube map      --trips TRIPS_PARQUET --output OUT_DIR
    python -m hotcube surges | trends | confidence | destinations  --trips TRIPS_PARQUET --output OUT_DIR

``--input`` is a folder of raw trip CSV files (``--lines-format table`` reads
a Parquet table of ``file_name, line_no, value`` instead). Jobs that
checkpoint need ``spark.checkpoint.dir``, set with ``--conf`` or
``--checkpoint-dir``; it must be a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from hotcube.grid import STANDARD_GRID
from hotcube.plans import hotspots as hs
from hotcube.plans import reports, surges, trends
from hotcube.plans.destinations import hotspot_destinations
from hotcube.plans.loading import load_trips
from hotcube.session import build_session
from hotcube.sources import sinks
from hotcube.sources.trips import read_trips, trip_points


# Each takes a trip table and gives a result to write, with its most telling column.
TRIP_JOBS = {
    "surges": (lambda trips: surges.surge_report(trip_points(trips)), "score"),
    "trends": (lambda trips: trends.hotspot_trends(hs.hotspot_map(trip_points(trips))), "trend_z"),
    "confidence": (lambda trips: trends.hotspot_confidence(hs.hotspot_map(trip_points(trips)), STANDARD_GRID.n_cells), "z"),
    "destinations": (lambda trips: hotspot_destinations(trips, hs.hotspots(trip_points(trips))), "trips"),
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hotcube", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=["report", "summary", "densest", "peak", "load", "map", *TRIP_JOBS])
    p.add_argument("--input", help="folder of raw trip CSV files (or a lines table)")
    p.add_argument("--trips", help="Parquet trip table, for the map and the jobs after it")
    p.add_argument("--output", help="folder to write the result to (replaced)")
    p.add_argument("--quarantine", help="folder for the load job's malformed lines (replaced)")
    p.add_argument("--profile", choices=["standard", "fitted"], default="standard")
    p.add_argument("--lines-format", choices=["text", "table"], default="text")
    p.add_argument("--top", type=int, default=50, help="cells kept by ranked reports")
    p.add_argument("--master", help="Spark master, when not launched by spark-submit")
    p.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if the session has none")
    p.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    conf = dict(kv.split("=", 1) for kv in args.conf)
    if args.checkpoint_dir and "spark.checkpoint.dir" not in conf:
        conf["spark.checkpoint.dir"] = args.checkpoint_dir
    existing = SparkSession.getActiveSession()
    spark = build_session("hotcube-" + args.job, args.master, conf)
    if args.job == "report":
        job = reports.hotspot_report if args.profile == "standard" else reports.hotspot_report_fitted
        result = job(spark, args.input, args.output, args.lines_format, args.top)
    elif args.job == "summary":
        result = reports.cube_summary_job(spark, args.input, args.lines_format)
    elif args.job == "densest":
        result = reports.densest_neighborhoods_job(spark, args.input, args.output,
                                                   args.lines_format, args.top)
    elif args.job == "peak":
        result = reports.peak_activity_job(spark, args.input, args.lines_format)
    elif args.job == "load":
        result = load_trips(spark, args.input, args.output, args.quarantine, args.lines_format)
    elif args.job in TRIP_JOBS:
        job, telling = TRIP_JOBS[args.job]
        sinks.write_table(job(read_trips(spark, args.trips)), args.output)
        result = spark.read.parquet(args.output).orderBy(telling, ascending=False)
    else:
        scored = hs.hotspot_map(trip_points(read_trips(spark, args.trips)))
        sinks.write_table(scored, args.output)
        result = spark.read.parquet(args.output).where("z >= 1.96").orderBy("z", ascending=False)
    result.show(args.top, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
