"""Keep the points inside a study envelope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.grid import STUDY_ENVELOPE, Envelope


def inside(lon: Column, lat: Column, env: Envelope = STUDY_ENVELOPE) -> Column:
    """True when ``(lon, lat)`` lies in ``env``; null and NaN are outside.

    Plain comparisons against literals, so Parquet scans receive them as
    pushed filters and skip row groups outside the box.
    """
    if env.closed:
        box = ((lon >= F.lit(env.west)) & (lon <= F.lit(env.east))
               & (lat >= F.lit(env.south)) & (lat <= F.lit(env.north)))
    else:
        box = ((lon > F.lit(env.west)) & (lon < F.lit(env.east))
               & (lat > F.lit(env.south)) & (lat < F.lit(env.north)))
    return box & ~F.isnan(lon) & ~F.isnan(lat)


def filter_envelope(df: DataFrame, env: Envelope = STUDY_ENVELOPE,
                    lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Rows of ``df`` whose ``(lon, lat)`` lies in ``env``; all columns kept."""
    return df.where(inside(F.col(lon), F.col(lat), env))
