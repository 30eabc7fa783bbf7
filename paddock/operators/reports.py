"""End-to-end racing analyses composed from the season, lap, cohort and ranking operators.

Each function takes DataFrames and returns one; reading tables stays with the caller. Those that rank drivers or merge laps into
a season report store small intermediate tables in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.durations import DEFAULT_MISSING_MS, format_duration
from paddock.functions.numeric import lenient_int, round_ratio
from paddock.functions.text import concat_strict
from paddock.operators.cohorts import (
    career_rates,
    eligible_results,
    mean_fastest_lap,
    mean_lap_time,
    season_leaders,
    season_winners,
    team_count_weights,
    team_season_dominance,
    teammate_head_to_head,
    teammate_points_dominance,
)
from paddock.operators.laps import laps_led_by_race, position_changes, season_overtakes
from paddock.operators.ranking import global_rank, rank_fusion, row_mean
from paddock.operators.seasons import season_finales, season_races
from paddock.session import cut_lineage


def constructor_dominance(races: DataFrame, constructor_standings: DataFrame, constructors: DataFrame,
                          first_year: int = 1990, last_year: int = 1999) -> DataFrame:
    """Constructor titles in an inclusive range of seasons, and race wins in those title seasons.

    A title is a standings row at position 1 at one of a season's finales. Columns:
    ``constructorId, name, totalChampWins, totalRaceWins``, most titles first.
    """
    finales = season_finales(season_races(races, first_year=first_year, last_year=last_year))
    titles = constructor_standings.where(F.col("position") == 1).join(
        finales.select("raceId"), "raceId", "left_semi"
    )
    per_team = titles.groupBy("constructorId").agg(
        F.count(F.lit(1)).alias("totalChampWins"), F.sum("wins").cast("long").alias("totalRaceWins")
    )
    return (
        per_team.join(constructors.select("constructorId", "name"), "constructorId", "left")
        .select("constructorId", "name", "totalChampWins", "totalRaceWins")
        .orderBy(F.desc("totalChampWins"), F.desc("totalRaceWins"), F.asc("constructorId"))
    )


def driver_consistency(races: DataFrame, lap_times: DataFrame, results: DataFrame, drivers: DataFrame,
                       season: int = 2012, missing_ms: int = DEFAULT_MISSING_MS) -> DataFrame:
    """Gap between mean race lap and mean fastest lap for the season's experienced drivers.

    Columns: ``driverId, driver, avgDiffMs, avgDiff``; smallest gap first.
    """
    # Experienced: lap count times the number of drivers with laps is at least the season's laps. The totals are windows over one
    # row per driver of the season, so the laps are read once.
    season_wide = Window.partitionBy()
    laps = mean_lap_time(lap_times, races, season).withColumns({
        "_drivers": F.count(F.lit(1)).over(season_wide), "_laps": F.sum("laps").over(season_wide)})
    experienced = laps.where(F.col("laps") * F.col("_drivers") >= F.col("_laps"))
    fastest = mean_fastest_lap(results, races, season, missing_ms)
    gap = F.floor(F.abs(F.col("avgMs") - F.col("avgFastestLapMs"))).cast("long")
    return (
        experienced
        .join(fastest, "driverId")
        .select("driverId", gap.alias("avgDiffMs"))
        .join(drivers.select("driverId", concat_strict("forename", "surname").alias("driver")), "driverId", "left")
        .select("driverId", "driver", "avgDiffMs", format_duration("avgDiffMs").alias("avgDiff"))
        .orderBy("avgDiffMs", "driverId")
    )


def season_driver_report(races: DataFrame, lap_times: DataFrame, results: DataFrame, drivers: DataFrame,
                         season: int = 2021, truncate_points: bool = True) -> DataFrame:
    """Thirteen metrics per driver for one season; see the column list in ``REPORT_COLUMNS``.

    Results reduce to one row per driver, lap sequences to one row per (race, driver) and then per
    driver; only these small tables are joined. Means and ratios are rounded half up to 2 places and
    remaining numeric NULLs become 0. Sorted by ``avgPositionsLost`` descending, then driver.
    """
    race_ids = season_races(races, season).select("raceId")
    res = results.join(race_ids, "raceId", "left_semi")
    pos = lenient_int("position")
    pts = F.col("points").cast("long") if truncate_points else F.col("points")
    per_driver = res.select("driverId", "grid", pos.alias("pos"), pts.alias("pts")).groupBy("driverId").agg(
        F.sum("pts").alias("champPoints"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pos").between(1, 3)).alias("totalPodiums"),
        F.sum("pos").alias("posSum"),
        F.count("pos").alias("posN"),
        F.sum(F.col("pos") - F.col("grid")).alias("deltaSum"),
        F.count(F.col("pos") - F.col("grid")).alias("deltaN"),
    )
    if truncate_points:
        avg_points = round_ratio("champPoints", "rows", 2)
    else:
        # Thousandths hold any share of a point exactly enough for two places.
        avg_points = round_ratio(F.round(F.col("champPoints") * 1000).cast("long"), F.col("rows") * 1000, 2)
    per_driver = per_driver.withColumn("averagePoints", avg_points)
    hundredths = F.round(F.col("averagePoints") * 100).cast("long")
    per_driver = per_driver.withColumn("ap100", hundredths)

    season_laps = lap_times.join(race_ids, "raceId", "left_semi")
    changes = position_changes(season_laps).groupBy("driverId").agg(
        F.sum("positionsLost").alias("totalPositionsLost"),
        F.sum("positionsGained").alias("totalPositionsWon"),
        F.count(F.lit(1)).alias("lapRaces"),
    )
    led = laps_led_by_race(season_laps).groupBy("driverId").agg(F.sum("lapsLed").alias("lapsLed"))
    # The season's totals come from the joined per-driver table, which is computed once.
    small = cut_lineage(per_driver.join(changes, "driverId", "full").join(led, "driverId", "full"))
    small = small.withColumns({"best": small.agg(F.max("ap100")).scalar(), "seasonLed": small.agg(F.sum("lapsLed")).scalar()})
    report = small.where(F.col("rows").isNotNull()).withColumn("pointPercent", round_ratio("ap100", "best", 2)).join(
        drivers.select("driverId", "code"), "driverId", "left")
    out = report.select(
        "driverId",
        "code",
        F.col("champPoints").cast("long" if truncate_points else "double").alias("champPoints"),
        "averagePoints",
        "pointPercent",
        F.col("totalPodiums").cast("long").alias("totalPodiums"),
        round_ratio("totalPodiums", "rows", 2).alias("podiumPercent"),
        round_ratio("posSum", "posN", 2).alias("avgPosition"),
        round_ratio("deltaSum", "deltaN", 2).alias("positionDelta"),
        round_ratio("totalPositionsLost", "lapRaces", 2).alias("avgPositionsLost"),
        round_ratio("totalPositionsWon", "lapRaces", 2).alias("avgPositionsWon"),
        F.col("totalPositionsLost").cast("long").alias("totalPositionsLost"),
        F.col("totalPositionsWon").cast("long").alias("totalPositionsWon"),
        F.col("lapsLed").cast("long").alias("lapsLed"),
        round_ratio("lapsLed", "seasonLed", 2).alias("percLapsLed"),
    )
    return out.na.fill(0).orderBy(F.desc("avgPositionsLost"), F.asc("driverId"))


def season_excitement(races: DataFrame, lap_times: DataFrame, driver_standings: DataFrame,
                      results: DataFrame, mean: str = "floor") -> DataFrame:
    """Seasons ranked by overtakes, distinct leaders and distinct winners, then by the mean rank.

    Each metric is ranked (descending, with gaps) over every season that has it *before* the inner
    join, so seasons without lap data take up leader and winner ranks and then drop out.
    """
    # One row per calendar year: a few hundred rows at most, so the ranks are plain windows.
    overtakes = global_rank(season_overtakes(lap_times, races), "positionsGainedSeason", "desc",
                            "rankPositionsGained")
    leaders = global_rank(season_leaders(driver_standings, races), "distinctLeaders", "desc",
                          "rankDistinctLeaders")
    winners = global_rank(season_winners(results, races), "distinctWinners", "desc", "rankDistinctWinners")
    joined = overtakes.join(leaders, "year").join(winners, "year")
    scored = joined.withColumn(
        "avgRank", row_mean(["rankPositionsGained", "rankDistinctLeaders", "rankDistinctWinners"], mean)
    )
    return global_rank(scored, "avgRank", "asc", "overallRank").select(
        "year",
        "positionsGainedSeason",
        "rankPositionsGained",
        F.col("distinctLeaders").cast("long").alias("distinctLeaders"),
        "rankDistinctLeaders",
        F.col("distinctWinners").cast("long").alias("distinctWinners"),
        "rankDistinctWinners",
        "avgRank",
        "overallRank",
    )


# Q5 metric columns, their rank columns and directions, in output order.
BEST_DRIVER_METRICS: dict[str, tuple[str, str]] = {
    "firstRowChance": ("rankFRC", "desc"),
    "avgGridStart": ("rankAGS", "asc"),
    "avgFinish": ("rankAF", "asc"),
    "totalPolePositions": ("rankTPP", "desc"),
    "poleChance": ("rankPoleC", "desc"),
    "percSeasonsWithPole": ("rankPSWP", "desc"),
    "percSeasonsWithWins": ("rankPSWW", "desc"),
    "podiumChance": ("rankPC", "desc"),
    "dominationPerc": ("rankDom", "desc"),
    "avgTopPosPerc": ("rankPosPerc", "desc"),
    "avgTopGridPerc": ("rankGridPerc", "desc"),
    "avgPosDom": ("rankPosDom", "desc"),
    "avgGridDom": ("rankGridDom", "desc"),
}


def best_driver(races: DataFrame, results: DataFrame, driver_standings: DataFrame, drivers: DataFrame,
                min_finishes: int = 5, min_seasons: int = 1, weight_by_teams: bool = True,
                mean: str = "exact", season_share: str = "race") -> DataFrame:
    """All-time driver ranking by the mean of thirteen career metric ranks.

    Eligibility (enough lead-lap finishes) filters the career rates and the head-to-head; points
    dominance compares all drivers. With ``weight_by_teams`` each result of a season counts once per
    team-season the driver has in the points-dominance table; ``season_share="season"`` counts the
    season percentages over seasons instead of result rows. Columns: ``driverId``, the 13 metrics,
    their 13 ranks, ``stats`` (mean rank), ``rank`` and ``fullName``; best first.
    """
    eligible = eligible_results(results, min_finishes)
    per_team = team_season_dominance(driver_standings, races, results)
    weights = team_count_weights(driver_standings, races, results, per_team) if weight_by_teams else None
    rates = career_rates(eligible, races, weights, season_share).select(
        "driverId",
        "firstRowChance",
        "avgGridStart",
        "avgFinish",
        F.col("poles").alias("totalPolePositions"),
        "poleChance",
        "percSeasonsWithPole",
        "percSeasonsWithWins",
        "podiumChance",
    )
    dominance = teammate_points_dominance(driver_standings, races, results, min_seasons, per_team).select(
        "driverId", "dominationPerc"
    )
    h2h = teammate_head_to_head(results, races, eligible=eligible).select(
        "driverId", "avgTopPosPerc", "avgTopGridPerc", "avgPosDom", "avgGridDom"
    )
    table = rates.join(dominance, "driverId", "left").join(h2h, "driverId", "left")
    ranked = rank_fusion(table, BEST_DRIVER_METRICS, mean=mean, key="driverId")
    names = drivers.select("driverId", concat_strict("forename", "surname").alias("fullName"))
    cols = ["driverId", *BEST_DRIVER_METRICS, *(r for r, _ in BEST_DRIVER_METRICS.values()), "stats", "rank"]
    return ranked.select(*cols).join(names, "driverId", "left").orderBy("rank", "driverId")


# The eight unweighted career metrics ranked by ``career_rate_rank_fusion``.
CAREER_FUSION_METRICS: dict[str, tuple[str, str]] = {
    "firstRowChance": ("rankFRC", "desc"),
    "poles": ("rankTPP", "desc"),
    "poleChance": ("rankPoleC", "desc"),
    "percSeasonsWithPole": ("rankPSWP", "desc"),
    "percSeasonsWithWins": ("rankPSWW", "desc"),
    "podiumChance": ("rankPC", "desc"),
    "avgGridStart": ("rankAGS", "asc"),
    "avgFinish": ("rankAF", "asc"),
}


def career_rate_rank_fusion(results: DataFrame, races: DataFrame, min_finishes: int = 5) -> DataFrame:
    """Eligible drivers ranked by the exact mean of their ranks on eight unweighted career metrics."""
    rates = career_rates(eligible_results(results, min_finishes), races)
    ranked = rank_fusion(rates, CAREER_FUSION_METRICS, mean="exact", key="driverId")
    ranks = [r for r, _ in CAREER_FUSION_METRICS.values()]
    return ranked.select("driverId", *ranks, "stats", "rank")
