"""What a scored map says over time and as a whole: which places heat up or cool
down, and which scores stand out once chance finds are accounted for."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.session import materialize

#: Confidence levels in percent, strictest first, with the share of false finds each allows.
LEVELS = {99: 0.01, 95: 0.05, 90: 0.10}


def mann_kendall(series: Column) -> tuple[Column, Column]:
    """``(s, trend_z)`` of an array of numbers in time order, by the Mann-Kendall
    trend test with its correction for ties (Kendall, "Rank Correlation
    Methods", 1975).

    ``s`` counts the later-minus-earlier pairs that rise minus those that
    fall. ``trend_z`` is null if all values are equal. Nulls are not allowed.
    """
    n = F.size(series)
    rises = F.transform(series, lambda later, at: F.aggregate(
        F.slice(series, 1, at), F.lit(0).cast("long"), lambda found, earlier: found + F.signum(later - earlier).cast("long")))
    s = F.aggregate(rises, F.lit(0).cast("long"), lambda a, b: a + b)
    # A group of g equal values takes off g * (g - 1) * (2 * g + 5): (g - 1) * (2 * g + 5) for each member.
    equal = F.transform(series, lambda a: F.size(F.filter(series, lambda b: a == b)).cast("long"))
    ties = F.aggregate(equal, F.lit(0).cast("long"), lambda a, g: a + (g - 1) * (2 * g + 5))
    variance = (n.cast("long") * (n - 1) * (2 * n + 5) - ties) / F.lit(18.0)
    return s, F.when(variance > 0, (s - F.signum(s.cast("double"))) / F.sqrt(variance))


def hotspot_trends(scored_map: DataFrame) -> DataFrame:
    """``x, y, lat_cell, lon_cell, s, trend_z`` for each space cell of a scored
    map: whether its scores rise (``trend_z`` above 0) or fall over time.

    A cell without scores has ``s`` 0 and a null ``trend_z``. Each cell's series
    is as long as the grid has time steps, whatever the input size.
    """
    series = (scored_map.groupBy("x", "y", "lat_cell", "lon_cell")
              .agg(F.array_sort(F.collect_list(F.when(F.col("z").isNotNull(), F.struct("t", "z")))).alias("scores"))
              .withColumn("series", F.col("scores.z")))
    s, trend = mann_kendall(F.col("series"))
    return series.select("x", "y", "lat_cell", "lon_cell", s.alias("s"), trend.alias("trend_z"))


def least_significant(scores: DataFrame, n: int, shares: dict[int, float] = LEVELS) -> dict[int, float | None]:
    """For each level, the least ``|z|`` that is significant among ``n`` scores
    when at most that share of the finds may be false (Benjamini and Hochberg,
    "Controlling the false discovery rate", 1995); ``None`` if no score is.

    The rule asks for the largest ``i`` such that the ``i`` smallest p-values
    are at most ``share * i / n``. Starting from ``i = n``, counting the scores
    beyond the present bound gives the next ``i``, until it no longer changes.
    Each count is one small aggregate, so the scores are never sorted.
    """
    found = {level: n for level in shares}
    bound = lambda level: -NormalDist().inv_cdf(shares[level] * found[level] / n / 2) if found[level] else None
    while True:
        bounds = {level: bound(level) for level in shares}
        beyond = [F.count_if(F.abs("z") >= F.lit(b)).alias(str(level)) for level, b in bounds.items() if b is not None]
        now = {**found, **{int(k): v for k, v in scores.agg(*beyond).first().asDict().items()}} if beyond else found
        if now == found:
            return bounds
        found = now


def hotspot_confidence(scored_map: DataFrame, n: int) -> DataFrame:
    """``x, y, t, lat_cell, lon_cell, z, level`` for each of the ``n`` cells of a
    scored map: the highest confidence (99, 95 or 90 percent) at which it is a
    hot spot, negative for cold spots, or 0.

    The levels hold for all cells together, so chance finds among thousands of
    tests do not pass as hot spots. Cells without a score have level 0.
    """
    scored_map = materialize(scored_map.select("x", "y", "t", "lat_cell", "lon_cell", "z"))
    level = F.lit(0)
    for confidence, least in reversed(least_significant(scored_map, n).items()):
        if least is not None:
            level = F.when(F.abs("z") >= F.lit(least), confidence).otherwise(level)
    return scored_map.withColumn("level", F.when(F.col("z") < 0, -level).otherwise(level).cast("long"))
