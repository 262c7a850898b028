"""Typed trip records and the point events taken from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 19 columns of a yellow-taxi trip file, in file order, lower-cased.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("vendorid", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("ratecodeid", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])

# Which columns hold the time and place of each end of a trip.
PICKUP = ("tpep_pickup_datetime", "pickup_longitude", "pickup_latitude")
DROPOFF = ("tpep_dropoff_datetime", "dropoff_longitude", "dropoff_latitude")


def read_trips(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed trips from Parquet, or from headered CSV with the fixed schema.

    Nothing is inferred: CSV is read with :data:`TRIP_SCHEMA`, so only the
    columns a query uses are parsed and filters reach the scan.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return (spark.read.schema(TRIP_SCHEMA)
                .option("header", "true")
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
                .csv(path))
    raise ValueError(f"unknown trip format {fmt!r}")


def trip_points(trips: DataFrame, end: tuple[str, str, str] = PICKUP, keep: Sequence[str] = ()) -> DataFrame:
    """Point events ``(ts, lon, lat)`` for one end of each trip, after the
    columns of the trips to ``keep``."""
    ts, lon, lat = end
    return trips.select(*keep, F.col(ts).alias("ts"),
                        F.col(lon).alias("lon"), F.col(lat).alias("lat"))
