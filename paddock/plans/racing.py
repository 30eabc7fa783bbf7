"""Racing jobs over a folder of tables: each reads what it needs and returns a DataFrame.

``data_dir`` holds one table each of races, results, lap_times, pit_stops, drivers, constructors,
driver_standings, constructor_standings and finish_status, as ``<table>.parquet``, a ``<table>/``
Parquet folder (flat or partitioned) or ``<table>.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.durations import DEFAULT_MISSING_MS, duration_kind, format_duration, parse_duration
from paddock.operators import cohorts, effects, form, laps, ratings, reports, sketches, skyline, summaries, teammates
from paddock.operators.seasons import season_finales as _season_finales
from paddock.session import ensure_checkpoint_dir
from paddock.sources.tables import TableFolder
from paddock.sources.writers import key_cardinality


def constructor_dominance(spark: SparkSession, data_dir: str, first_year: int = 1990,
                          last_year: int = 1999) -> DataFrame:
    """Constructor titles in a range of seasons (default 1990-1999) and race wins in those title seasons."""
    t = TableFolder(spark, data_dir)
    return reports.constructor_dominance(t.races, t.constructor_standings, t.constructors, first_year, last_year)


def driver_consistency(spark: SparkSession, data_dir: str, season: int = 2012) -> DataFrame:
    """Gap between mean race lap and mean fastest lap for one season's experienced drivers."""
    t = TableFolder(spark, data_dir)
    return reports.driver_consistency(t.races, t.lap_times, t.results, t.drivers, season)


def season_driver_report(spark: SparkSession, data_dir: str, season: int = 2021,
                         truncate_points: bool = True) -> DataFrame:
    """Thirteen points, podium, position-change and laps-led metrics per driver for one season."""
    t = TableFolder(spark, data_dir)
    return reports.season_driver_report(t.races, t.lap_times, t.results, t.drivers, season, truncate_points)


def season_excitement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons ranked by overtakes, distinct leaders and distinct winners, then by their mean rank."""
    t = TableFolder(spark, data_dir)
    return reports.season_excitement(t.races, t.lap_times, t.driver_standings, t.results)


def best_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time driver ranking by the mean of thirteen career metric ranks."""
    t = TableFolder(spark, data_dir)
    return reports.best_driver(t.races, t.results, t.driver_standings, t.drivers)


def career_rate_rank_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible drivers ranked by the mean of their ranks on eight career rates."""
    t = TableFolder(spark, data_dir)
    return reports.career_rate_rank_fusion(t.results, t.races)


def season_finales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The race or races with the highest round of each season."""
    return _season_finales(TableFolder(spark, data_dir).races)


def mean_lap_time(spark: SparkSession, data_dir: str, season: int = 2012) -> DataFrame:
    """Lap count and mean lap time per driver over one season."""
    t = TableFolder(spark, data_dir)
    return cohorts.mean_lap_time(t.lap_times, t.races, season)


def experienced_drivers(spark: SparkSession, data_dir: str, season: int = 2012) -> DataFrame:
    """Drivers of a season with at least the mean number of laps per driver."""
    t = TableFolder(spark, data_dir)
    return cohorts.experienced_drivers(t.lap_times, t.races, season)


def mean_fastest_lap(spark: SparkSession, data_dir: str, season: int = 2012,
                     missing_ms: int = DEFAULT_MISSING_MS) -> DataFrame:
    """Mean fastest lap per driver in a season, a missing marker scoring a fixed penalty."""
    t = TableFolder(spark, data_dir)
    return cohorts.mean_fastest_lap(t.results, t.races, season, missing_ms)


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places gained and lost per driver and race between consecutive recorded laps."""
    return laps.position_changes(TableFolder(spark, data_dir).lap_times)


def laps_led(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps led per season and driver, and their share of the season's leading laps."""
    t = TableFolder(spark, data_dir)
    return laps.laps_led(t.lap_times, t.races)


def laps_led_series(spark: SparkSession, data_dir: str, season: int = 2021) -> DataFrame:
    """Laps led per driver code in one season, ordered for a bar chart."""
    t = TableFolder(spark, data_dir)
    return summaries.laps_led_series(t.lap_times, t.races, t.drivers, season)


def season_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places gained between consecutive laps, summed per season."""
    t = TableFolder(spark, data_dir)
    return laps.season_overtakes(t.lap_times, t.races)


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct championship leaders per season."""
    t = TableFolder(spark, data_dir)
    return cohorts.season_leaders(t.driver_standings, t.races)


def season_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct race winners per season."""
    t = TableFolder(spark, data_dir)
    return cohorts.season_winners(t.results, t.races)


def eligible_results(spark: SparkSession, data_dir: str, min_finishes: int = 5) -> DataFrame:
    """Results rows of drivers with enough lead-lap finishes over their career."""
    r = TableFolder(spark, data_dir).results
    return cohorts.eligible_results(r, min_finishes).select(
        "resultId", "raceId", "driverId", "constructorId", "grid", "position", "points", "statusId"
    )


def teammate_points_dominance(spark: SparkSession, data_dir: str, min_seasons: int = 1) -> DataFrame:
    """Share of a driver's team-seasons in which they were the team's top final scorer."""
    t = TableFolder(spark, data_dir)
    return cohorts.teammate_points_dominance(t.driver_standings, t.races, t.results, min_seasons)


def teammate_head_to_head(spark: SparkSession, data_dir: str, min_finishes: int = 5) -> DataFrame:
    """How often an eligible driver beat teammates at the finish and on the grid."""
    t = TableFolder(spark, data_dir)
    return cohorts.teammate_head_to_head(t.results, t.races, min_finishes)


def career_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals and rates per driver: front rows, poles, wins, podiums, mean grid and finish."""
    t = TableFolder(spark, data_dir)
    return cohorts.career_rates(t.results, t.races)


def parse_fastest_lap_times(spark: SparkSession, data_dir: str, missing_ms: int = DEFAULT_MISSING_MS) -> DataFrame:
    """Every result's fastest-lap text as milliseconds, with its kind (marker, null, valid, malformed)."""
    r = TableFolder(spark, data_dir).results
    raw = F.col("fastestLapTime")
    return r.select("resultId", raw.alias("raw"), parse_duration(raw, missing_ms).alias("ms"),
                    duration_kind(raw).alias("kind"))


def format_lap_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lap's milliseconds rendered as m:ss.SSS and compared with the feed's own text."""
    lt = TableFolder(spark, data_dir).lap_times
    key = ["raceId", "driverId", "lap", "milliseconds"]
    rows = lt.select(*key, "time").dropDuplicates(key)
    formatted = format_duration("milliseconds")
    return rows.select(
        *key,
        formatted.alias("formatted"),
        F.when(F.col("milliseconds").isNotNull(), F.coalesce(formatted == F.col("time"), F.lit(False)))
        .alias("matches"),
    )


def partition_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of candidate partition columns, to choose a storage layout."""
    t = TableFolder(spark, data_dir)
    parts = [
        key_cardinality(t.lap_times, ["raceId", "driverId"]).withColumn("table_name", F.lit("lap_times")),
        key_cardinality(t.results, ["raceId"]).withColumn("table_name", F.lit("results")),
        key_cardinality(t.complaints, ["boro_nm", "addr_pct_cd", "ky_cd"]).withColumn(
            "table_name", F.lit("complaints")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "column_name", "distinct_values", "rows")


def approx_season_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct race winners per season with the exact count and a bound check."""
    t = TableFolder(spark, data_dir)
    return sketches.approx_season_winners(t.results, t.races)


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile lap time per race."""
    return sketches.approx_lap_time_quantiles(TableFolder(spark, data_dir).lap_times)


def lap_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table counts of lap rows, distinct rows, drivers, races and timed laps."""
    return summaries.lap_coverage_counts(TableFolder(spark, data_dir).lap_times)


def lap_order_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order per race and lap as an array of driver ids (lap-chart data)."""
    return laps.lap_order_arrays(TableFolder(spark, data_dir).lap_times)


def lap_time_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in lap time from each driver's previous recorded lap."""
    return laps.lap_time_deltas(TableFolder(spark, data_dir).lap_times)


def race_pace_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and best lap per race and driver without pit-stop laps, ranked within the race."""
    t = TableFolder(spark, data_dir)
    return laps.race_pace(t.lap_times, t.pit_stops)


def pit_stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops, total and shortest stop time, and first stop lap per race and driver."""
    return summaries.pit_stop_summary(TableFolder(spark, data_dir).pit_stops)


def result_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result with its status text and a coarse outcome class."""
    t = TableFolder(spark, data_dir)
    return summaries.result_status_labels(t.results, t.finish_status)


def race_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every race id seen anywhere, with where it appears and its row counts."""
    t = TableFolder(spark, data_dir)
    return summaries.race_coverage_audit(t.races, t.results, t.lap_times)


def driver_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and season: starts, wins, podiums, points, teams and final standing."""
    t = TableFolder(spark, data_dir)
    return summaries.driver_season_summary(t.results, t.races, t.driver_standings)


def constructor_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per constructor and season: entries, wins, one-two finishes, points and final standing."""
    t = TableFolder(spark, data_dir)
    return summaries.constructor_season_summary(t.results, t.races, t.constructor_standings)


def championship_leader_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The championship leader after each race, the gap to second and leader changes."""
    t = TableFolder(spark, data_dir)
    return summaries.championship_leader_timeline(t.driver_standings, t.races)


def grid_to_finish_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places gained from grid to finish per race, with the biggest climber."""
    return summaries.grid_to_finish_gains(TableFolder(spark, data_dir).results)


def standings_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored driver standings that disagree with totals recomputed from results."""
    t = TableFolder(spark, data_dir)
    return summaries.standings_consistency_check(t.driver_standings, t.results, t.races)


def constructor_points_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each constructor's share of the season's points."""
    t = TableFolder(spark, data_dir)
    return summaries.constructor_points_share(t.results, t.races)


def teammate_finish_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and team, the gap between the two best classified teammates."""
    return summaries.teammate_finish_gaps(TableFolder(spark, data_dir).results)


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the teammate graph across all seasons."""
    t = TableFolder(spark, data_dir)
    return teammates.teammate_components(t.results, t.races)


def teammate_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over teammate defeats, each loss pointing to the teammate who finished ahead."""
    ensure_checkpoint_dir(spark)
    return teammates.teammate_pagerank(TableFolder(spark, data_dir).results)


def driver_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race-by-race Elo ratings from classified finishing orders."""
    t = TableFolder(spark, data_dir)
    return ratings.elo_ratings(t.results, t.races)


def stint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and best lap per driver's stint between pit stops in each race."""
    t = TableFolder(spark, data_dir)
    return laps.stint_pace(t.lap_times, t.pit_stops)


def circuit_lap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest race lap per circuit and season, and whether it was a new record."""
    t = TableFolder(spark, data_dir)
    return form.circuit_lap_records(t.lap_times, t.races, t.circuits)


def constructor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each team's cars broke down per season, the main cause and the rank among teams."""
    t = TableFolder(spark, data_dir)
    return form.constructor_reliability(t.results, t.races, t.finish_status)


def driver_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's longest runs of front rows, wins, podiums and points finishes."""
    t = TableFolder(spark, data_dir)
    return form.driver_streaks(t.results, t.races)


def race_gaps_by_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed time per driver and lap with the gaps to the leader and to the driver ahead."""
    return form.race_gaps_by_lap(TableFolder(spark, data_dir).lap_times)


def qualifying_vs_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean race lap against best qualifying lap per driver and season."""
    t = TableFolder(spark, data_dir)
    return form.qualifying_vs_race_pace(t.qualifying, t.lap_times, t.races)


def prerace_driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each driver and team before each race, for models that must not look ahead."""
    t = TableFolder(spark, data_dir)
    return form.prerace_driver_form(t.results, t.races)


def overtake_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who passed whom in each season, how often on the track, and how often the other struck back."""
    t = TableFolder(spark, data_dir)
    return laps.overtake_pairs(t.lap_times, t.races, t.pit_stops)


def tyre_stint_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much slower each driver's laps become within every stint, beside others on the same tyres."""
    t = TableFolder(spark, data_dir)
    return laps.tyre_stint_degradation(t.tyres, t.lap_times, t.pit_stops)


def retirement_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a team's car is free of breakdowns after each lap, and whether it differs from the season's other teams."""
    t = TableFolder(spark, data_dir)
    return form.retirement_survival(t.results, t.races, t.finish_status)


def career_skyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers whom no other driver beats on every career rate, and how many others each beats."""
    return skyline.career_skyline(TableFolder(spark, data_dir).results)


def driver_and_car_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of a finishing place is due to each driver and how much to each year's car."""
    t = TableFolder(spark, data_dir)
    return effects.driver_and_car_effects(t.results, t.races)
