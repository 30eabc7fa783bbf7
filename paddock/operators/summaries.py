"""Per-season, per-race and audit summaries of the racing catalog.

Every summary aggregates facts first (map-side partial aggregation) and joins dimensions afterwards,
so the only full-size shuffles are the ones keyed by the summary's own grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.numeric import lenient_int, round_half_up
from paddock.functions.text import concat_strict, null_marker
from paddock.operators.ranking import metric_series
from paddock.operators.seasons import season_finales, with_season

# Status texts with a fixed outcome class, and the shape of a lapped finisher's status "+k Lap(s)".
FIXED_OUTCOMES = {"Finished": "finished", "Disqualified": "disqualified"}
LAPPED_PATTERN = r"^\+[0-9]+ Laps?\z"


def driver_season_summary(results: DataFrame, races: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """Per ``(year, driverId)``: starts, wins, podiums, points, teams, final position and points."""
    pos = lenient_int("position")
    r = with_season(results.select("raceId", "driverId", "constructorId", "points", pos.alias("pos")), races)
    per = r.groupBy("year", "driverId").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("pos") == 1).alias("wins"),
        F.count_if(F.col("pos").between(1, 3)).alias("podiums"),
        F.sum("points").alias("points"),
        F.count_distinct("constructorId").alias("teams"),
    )
    finales = season_finales(races).select("raceId", "year")
    final = (
        driver_standings.select("raceId", "driverId", "position", "points")
        .join(finales, "raceId")
        .groupBy("year", "driverId")
        .agg(F.min(F.struct("position", "points")).alias("best"))
        .select("year", "driverId", F.col("best.position").alias("finalPosition"),
                F.col("best.points").alias("finalPoints"))
    )
    return per.join(final, ["year", "driverId"], "left").select(
        "year", "driverId", "starts", "wins", "podiums", "points", "teams", "finalPosition", "finalPoints"
    )


def constructor_season_summary(results: DataFrame, races: DataFrame,
                               constructor_standings: DataFrame) -> DataFrame:
    """Per ``(year, constructorId)``: entries, wins, one-two finishes, points, final standings position."""
    pos = lenient_int("position")
    r = with_season(results.select("raceId", "constructorId", "points", pos.alias("pos")), races)
    per_race = r.groupBy("year", "raceId", "constructorId").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("pos") == 1).alias("wins"),
        (F.max((F.col("pos") == 1).cast("int")) * F.max((F.col("pos") == 2).cast("int"))).alias("oneTwo"),
        F.sum("points").alias("points"),
    )
    per = per_race.groupBy("year", "constructorId").agg(
        F.sum("entries").cast("long").alias("entries"),
        F.sum("wins").cast("long").alias("wins"),
        F.coalesce(F.sum("oneTwo"), F.lit(0)).cast("long").alias("oneTwos"),
        F.sum("points").alias("points"),
    )
    finales = season_finales(races).select("raceId", "year")
    final = (
        constructor_standings.select("raceId", "constructorId", "position")
        .join(finales, "raceId")
        .groupBy("year", "constructorId")
        .agg(F.min("position").alias("finalPosition"))
    )
    return per.join(final, ["year", "constructorId"], "left")


def championship_leader_timeline(driver_standings: DataFrame, races: DataFrame) -> DataFrame:
    """After each race: the leader (lowest driverId at position 1), their points, the gap to second,
    and whether the leader changed since the previous race of the season by ``(round, raceId)``.

    A race missing from ``races`` stays, with no year and round and no change of leader.
    """
    s = driver_standings.select("raceId", "driverId", "points", "position")
    per_race = s.groupBy("raceId").agg(
        F.min(F.when(F.col("position") == 1, F.struct("driverId", "points"))).alias("lead"),
        F.max(F.when(F.col("position") == 2, F.col("points"))).alias("secondPoints"),
    )
    timed = with_season(per_race, races, "left")
    w = Window.partitionBy("year").orderBy("round", "raceId")
    prev = F.lag("lead.driverId", 1).over(w)
    first = F.row_number().over(w) == 1
    return timed.select(
        "raceId",
        "year",
        "round",
        F.col("lead.driverId").alias("leaderId"),
        F.col("lead.points").alias("leaderPoints"),
        (F.col("lead.points") - F.col("secondPoints")).alias("gap"),
        F.when(first | F.col("year").isNull(), F.lit(False)).otherwise(~F.col("lead.driverId").eqNullSafe(prev)).alias("leaderChanged"),
    )


def grid_to_finish_gains(results: DataFrame) -> DataFrame:
    """Per race, over classified results with a grid slot above 0: count, mean gain, best gain and
    the driver who made it (lowest driverId on ties)."""
    pos = lenient_int("position")
    r = results.select("raceId", "driverId", (F.col("grid") - pos).alias("gain")).where(
        pos.isNotNull() & (F.col("grid") > 0)
    )
    per = r.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("classified"),
        F.avg("gain").cast("double").alias("meanGain"),
        F.max("gain").alias("bestGain"),
        F.min(F.struct((-F.col("gain")).alias("g"), F.col("driverId"))).alias("top"),
    )
    return per.select("raceId", "classified", "meanGain", "bestGain", F.col("top.driverId").alias("climberId"))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per ``(raceId, driverId)``: distinct stops, total and shortest stop milliseconds, first stop lap.

    Copies collapse first; the dedupe and the aggregate share one shuffle on the race-driver key.
    """
    distinct = pit_stops.select("raceId", "driverId", "stop", "lap", "milliseconds").repartition(
        "raceId", "driverId"
    ).dropDuplicates()
    return distinct.groupBy("raceId", "driverId").agg(
        F.count_distinct("stop").alias("stops"),
        F.sum("milliseconds").cast("long").alias("totalMs"),
        F.min("milliseconds").alias("shortestMs"),
        F.min("lap").alias("firstLap"),
    )


def standings_consistency_check(driver_standings: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Standings rows whose stored points or wins disagree with totals recomputed from results.

    Expected values at race r of season y sum the driver's results over races of y with round <= r's
    round. Results and standings of one driver-season are merged into one sequence and summed with a
    RANGE frame on ``round``, so each standings row sees exactly the results at or before its round;
    a driver-season is bounded by the calendar, so the window never builds a hot partition.
    """
    pos = lenient_int("position")
    res = with_season(results.select("raceId", "driverId", "points", pos.alias("pos")), races).select(
        "driverId", "year", "round",
        F.lit(None).cast("long").alias("driverStandingsId"),
        F.lit(None).cast("long").alias("raceId"),
        F.col("points").alias("resPoints"),
        (F.col("pos") == 1).cast("long").alias("resWin"),
        F.lit(None).cast("double").alias("points"),
        F.lit(None).cast("int").alias("wins"),
    )
    st = with_season(driver_standings.select("driverStandingsId", "raceId", "driverId", "points", "wins"),
                     races).select(
        "driverId", "year", "round", "driverStandingsId", "raceId",
        F.lit(0.0).alias("resPoints"), F.lit(0).cast("long").alias("resWin"), "points", "wins",
    )
    w = Window.partitionBy("driverId", "year").orderBy("round").rangeBetween(Window.unboundedPreceding, 0)
    merged = res.unionByName(st).select(
        "*",
        F.coalesce(F.sum("resPoints").over(w), F.lit(0.0)).alias("expectedPoints"),
        F.coalesce(F.sum(F.coalesce("resWin", F.lit(0))).over(w), F.lit(0)).cast("long").alias("expectedWins"),
    )
    return merged.where(
        F.col("driverStandingsId").isNotNull()
        & (
            (F.abs(F.col("points") - F.col("expectedPoints")) > 1e-9)
            | (F.col("wins").cast("long") != F.col("expectedWins"))
        )
    ).select("driverStandingsId", "raceId", "driverId", "points", "expectedPoints", "wins", "expectedWins")


def result_status_labels(results: DataFrame, finish_status: DataFrame) -> DataFrame:
    """Each result with its status text and a coarse outcome class.

    Statuses with a fixed class are recoded through a literal map (an unknown text gives NULL and
    falls through to the "+k Lap(s)" pattern, then to "retired"). ``finish_status`` is a fixed list
    of a few dozen codes, so it is broadcast.
    """
    status = F.broadcast(finish_status.select("statusId", "status"))
    r = results.select("resultId", "statusId").join(status, "statusId", "left")
    s = F.col("status")
    fixed = F.try_element_at(F.create_map(*[F.lit(x) for kv in FIXED_OUTCOMES.items() for x in kv]), s)
    outcome = (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(fixed.isNotNull(), fixed)
        .when(s.rlike(LAPPED_PATTERN), F.lit("lapped"))
        .otherwise(F.lit("retired"))
    )
    return r.select("resultId", "statusId", "status", outcome.alias("outcome"))


def enriched_results(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame,
                     finish_status: DataFrame) -> DataFrame:
    """One row per results row with race, driver, constructor and status details (NULL when unknown)."""
    r = results.select("resultId", "raceId", "driverId", "constructorId", "grid",
                       lenient_int("position").alias("position"), "points", "statusId")
    race = races.select("raceId", "year", "round", F.col("name").alias("raceName"))
    drv = drivers.select("driverId", concat_strict("forename", "surname").alias("fullName"),
                         null_marker("code").alias("code"))
    con = constructors.select("constructorId", F.col("name").alias("constructorName"))
    status = F.broadcast(finish_status.select("statusId", "status"))
    return (
        r.join(race, "raceId", "left")
        .join(drv, "driverId", "left")
        .join(con, "constructorId", "left")
        .join(status, "statusId", "left")
        .select("resultId", "raceId", "year", "round", "raceName", "driverId", "fullName", "code",
                "constructorId", "constructorName", "grid", "position", "points", "status")
    )


def constructor_points_share(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each constructor's share of the season's points from results, half up to 4 places."""
    per = with_season(results.select("raceId", "constructorId", "points"), races).groupBy(
        "year", "constructorId"
    ).agg(F.sum("points").alias("points"))
    total = F.sum("points").over(Window.partitionBy("year"))
    return per.select(
        "year", "constructorId", "points",
        F.when(total != 0, round_half_up(F.col("points") / total, 4)).alias("share"),
    )


def teammate_finish_gaps(results: DataFrame) -> DataFrame:
    """Per race and constructor with two classified cars: the lead driver and the gap to the second."""
    pos = lenient_int("position")
    r = results.select("raceId", "constructorId", "driverId", pos.alias("pos")).where(F.col("pos").isNotNull())
    per = r.groupBy("raceId", "constructorId").agg(
        F.min(F.struct("pos", "driverId")).alias("lead"),
        F.array_sort(F.collect_list("pos")).alias("places"),
    ).where(F.size("places") >= 2)
    best = F.col("places")[0]
    second = F.col("places")[1]
    return per.select("raceId", "constructorId", F.col("lead.driverId").alias("leadDriverId"),
                      best.alias("bestPosition"), second.alias("secondPosition"), (second - best).alias("gap"))


def race_coverage_audit(races: DataFrame, results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Every race id seen in races, results or lap_times, with where it appears and row counts."""
    listed = races.groupBy("raceId").agg(F.max("year").alias("year")).withColumn("inRaces", F.lit(True))
    res = results.groupBy("raceId").agg(F.count(F.lit(1)).alias("resultRows"))
    laps = lap_times.groupBy("raceId").agg(F.count(F.lit(1)).alias("lapRows"))
    return listed.join(res, "raceId", "full").join(laps, "raceId", "full").select(
        "raceId",
        "year",
        F.coalesce("inRaces", F.lit(False)).alias("inRaces"),
        F.coalesce("resultRows", F.lit(0)).cast("long").alias("resultRows"),
        F.coalesce("lapRows", F.lit(0)).cast("long").alias("lapRows"),
    )


def lap_coverage_counts(lap_times: DataFrame) -> DataFrame:
    """One row of whole-table counts: rows, distinct rows, distinct drivers and races, timed laps.

    Rows reduce to one per (race, driver) first, counting distinct rows inside each; the distinct
    driver and race counts then run over that much smaller table.
    """
    row = F.struct("lap", "position", "time", "milliseconds")
    per = lap_times.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(row).alias("distinctRows"),
        F.count("milliseconds").alias("timedLaps"),
    )
    return per.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("distinctRows"), F.lit(0)).cast("long").alias("distinctRows"),
        (F.count_distinct("driverId") + F.max(F.col("driverId").isNull().cast("long"))).alias("distinctDrivers"),
        (F.count_distinct("raceId") + F.max(F.col("raceId").isNull().cast("long"))).alias("distinctRaces"),
        F.coalesce(F.sum("timedLaps"), F.lit(0)).cast("long").alias("timedLaps"),
    ).select("rows", "distinctRows",
             F.coalesce("distinctDrivers", F.lit(0)).alias("distinctDrivers"),
             F.coalesce("distinctRaces", F.lit(0)).alias("distinctRaces"), "timedLaps")


def laps_led_series(lap_times: DataFrame, races: DataFrame, drivers: DataFrame, season: int = 2021) -> DataFrame:
    """Laps led per driver with laps in the season, labelled by driver code, ordered for a bar chart."""
    race_ids = races.where(F.col("year") == season).select("raceId")
    laps = lap_times.select("raceId", "driverId", "lap", "position").join(race_ids, "raceId", "left_semi")
    led = F.when(F.col("position") == 1, F.struct("raceId", "lap"))
    per = laps.groupBy("driverId").agg(F.count_distinct(led).alias("value"))
    labelled = per.join(drivers.select("driverId", F.col("code").alias("label")), "driverId", "left")
    return metric_series(labelled, "label", "value", tiebreak="driverId")
