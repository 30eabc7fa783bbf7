"""Approximate aggregates with stated error bounds: distinct counts, quantiles and heavy hitters.

All of them are mergeable sketches evaluated by Spark's partial/final aggregation, so each group's
state stays small no matter how many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.laps import LAP_KEY
from paddock.operators.seasons import with_season


def within_bound(approx: Column, exact: Column, rel: float, small: int, slack: int) -> Column:
    """True when ``approx`` is within ``rel`` of ``exact``, or within ``slack`` when ``exact <= small``."""
    err = F.abs(approx - exact)
    return F.when(exact <= small, err <= slack).otherwise(err <= F.lit(rel) * exact)


def approx_season_winners(results: DataFrame, races: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Distinct race winners (position text "1") per season, HyperLogLog++ estimate next to the exact
    count, and whether the estimate meets the 15% (or +-1 up to 10) bound."""
    r = with_season(results.select("raceId", "driverId", "positionText"), races)
    winner = F.when(F.col("positionText") == "1", F.col("driverId"))
    per = r.groupBy("year").agg(
        F.approx_count_distinct(winner, rsd).alias("approxWinners"),
        F.count_distinct(winner).alias("exactWinners"),
    )
    return per.select(
        "year", "approxWinners", "exactWinners",
        within_bound(F.col("approxWinners"), F.col("exactWinners"), 0.15, 10, 1).alias("withinBound"),
    )


def approx_lap_time_quantiles(lap_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile lap milliseconds per race from a quantile sketch.

    ``accuracy`` 10000 bounds the rank error by n / 10000, far inside the 1% allowed. Copies
    collapse first. Columns: ``raceId, laps, p50Ms, p90Ms``.
    """
    laps = lap_times.select(*LAP_KEY, "milliseconds").dropDuplicates(LAP_KEY)
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    per = laps.groupBy("raceId").agg(F.count(F.lit(1)).alias("laps"), q.alias("q"))
    return per.select("raceId", "laps", F.col("q")[0].cast("long").alias("p50Ms"),
                      F.col("q")[1].cast("long").alias("p90Ms"))


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = 0.02,
                       out: str = "approxDistinct") -> DataFrame:
    """Per ``key`` (NULL its own group): an estimate of distinct non-NULL ``value`` and the exact row count."""
    return df.groupBy(key).agg(
        F.approx_count_distinct(value, rsd).alias(out), F.count(F.lit(1)).alias("rows")
    )


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01, error: float = 0.001,
                  out: str = "approxCount") -> DataFrame:
    """Values whose count is at least ``support`` of all rows (NULL is a value).

    Counts per value are combined map-side, so each task ships one partial count per distinct value
    it saw; the threshold is a scalar subquery over the same scan. The reported counts are exact,
    which satisfies any additive error bound.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(out))
    total = counts.agg(F.sum(out)).scalar()
    return counts.where(F.col(out) >= F.lit(support) * total)
