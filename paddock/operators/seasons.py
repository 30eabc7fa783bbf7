"""Season structure: attaching seasons to facts and finding each season's last race."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def season_races(races: DataFrame, season: int | None = None, first_year: int | None = None,
                 last_year: int | None = None) -> DataFrame:
    """``raceId, year, round`` of the races in one season or an inclusive range of seasons.

    The year filter is a plain column predicate, so it reaches the Parquet scan.
    """
    r = races.select("raceId", "year", "round")
    if season is not None:
        r = r.where(F.col("year") == season)
    if first_year is not None:
        r = r.where(F.col("year") >= first_year)
    if last_year is not None:
        r = r.where(F.col("year") <= last_year)
    return r


def season_finales(races: DataFrame) -> DataFrame:
    """The race or races with the numerically highest round of each year: ``year, raceId, round``.

    The highest round per year is a tiny aggregate (one row per year, pre-aggregated map-side), joined
    back on ``(year, round)``; ties are all kept. No window over the race rows, so no race-level shuffle
    keyed by year.
    """
    r = races.select("raceId", "year", "round")
    last = r.groupBy("year").agg(F.max("round").alias("round"))
    return r.join(last, ["year", "round"], "inner").select("year", "raceId", "round")


def with_season(facts: DataFrame, races: DataFrame, how: str = "inner") -> DataFrame:
    """Adds ``year`` (and ``round``) from ``races`` to rows keyed by ``raceId``.

    ``how="inner"`` drops facts of unlisted races; ``"left"`` keeps them with a NULL year.
    """
    return facts.join(races.select("raceId", "year", "round"), "raceId", how)
