"""Records, streaks, reliability and form: how drivers, teams and circuits stand over many races."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.durations import parse_duration
from paddock.functions.numeric import lenient_int
from paddock.operators.summaries import LAPPED_PATTERN

# Status texts that end a race for reasons other than the car.
NO_FAILURE = ("Finished", "Disqualified", "Accident", "Collision", "Spun off", "Withdrew")
# Races that count as recent form.
RECENT = 5


def broke_down() -> Column:
    """Whether the car failed, by the text of its ``status``; NULL for an unlisted one."""
    return ~F.col("status").isin(*NO_FAILURE) & ~F.col("status").rlike(LAPPED_PATTERN)


def circuit_lap_records(lap_times: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Fastest race lap per circuit and season, who set it, and whether it beat all earlier seasons there.

    Ties go to the lowest race, lap and driver. The first season with laps sets a record; equalling one does not.
    """
    timed = lap_times.where(F.col("milliseconds").isNotNull()).join(races.select("raceId", "circuitId", "year"), "raceId")
    best = timed.groupBy("circuitId", "year").agg(F.min(F.struct("milliseconds", "raceId", "lap", "driverId")).alias("best"))
    seasons = Window.partitionBy("circuitId").orderBy("year")
    earlier = F.min("best.milliseconds").over(seasons.rowsBetween(Window.unboundedPreceding, -1))
    records = best.withColumns({"recordMs": F.min("best.milliseconds").over(seasons),
                                "newRecord": F.coalesce(F.col("best.milliseconds") < earlier, F.lit(True))})
    places = circuits.select("circuitId", F.col("name").alias("circuit"), "country")
    return records.join(places, "circuitId", "left").select(
        "circuitId", "year", "circuit", "country", F.col("best.milliseconds").alias("bestMs"), "best.raceId", "best.driverId", "best.lap",
        "recordMs", "newRecord")


def constructor_reliability(results: DataFrame, races: DataFrame, finish_status: DataFrame) -> DataFrame:
    """Share of a team's entries that broke down per season, laps per failure, main cause and rank in the season."""
    rows = results.select("raceId", "constructorId", "statusId", "laps").join(races.select("raceId", "year"), "raceId")
    causes = rows.join(finish_status, "statusId", "left").groupBy("year", "constructorId", F.when(broke_down(), F.col("status")).alias("cause")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("laps").alias("laps"))
    failed = F.col("cause").isNotNull()
    teams = causes.groupBy("year", "constructorId").agg(
        F.sum("n").alias("entries"), F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("failures"),
        F.sum("laps").alias("laps"), F.min(F.when(failed, F.struct((-F.col("n")).alias("n"), "cause"))).alias("main"))
    teams = teams.withColumn("failureRate", F.col("failures") / F.col("entries"))
    return teams.select("year", "constructorId", "entries", "failures", "failureRate",
                        F.try_divide("laps", "failures").cast("double").alias("lapsPerFailure"), F.col("main.cause").alias("mainCause"),
                        F.rank().over(Window.partitionBy("year").orderBy("failureRate")).alias("seasonRank"))


def driver_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Longest runs of consecutive entered races on the front row, won, on the podium and in the points.

    Of equally long runs the earliest counts. Columns: ``driverId, kind, length, firstRaceId, lastRaceId``.
    """
    pos = lenient_int("position")
    success = {"frontRow": F.col("grid").isin(1, 2), "win": pos == 1, "podium": pos.between(1, 3), "points": F.col("points") > 0}
    entered = results.select("raceId", "driverId", *[F.coalesce(c, F.lit(False)).alias(k) for k, c in success.items()]).groupBy(
        "raceId", "driverId").agg(*[F.max(k).alias(k) for k in success]).join(races.select("raceId", "date"), "raceId")
    kinds = entered.unpivot(["raceId", "driverId", "date"], list(success), "kind", "done")
    # Races since the career began without success number the runs.
    runs = kinds.withColumn("run", F.sum((~F.col("done")).cast("int")).over(Window.partitionBy("driverId", "kind").orderBy("date", "raceId")))
    runs = runs.where("done").groupBy("driverId", "kind", "run").agg(
        F.count(F.lit(1)).alias("length"), F.min(F.struct("date", "raceId")).alias("first"), F.max(F.struct("date", "raceId")).alias("last"))
    best = runs.groupBy("driverId", "kind").agg(F.min(F.struct((-F.col("length")).alias("shorter"), "first", "last")).alias("best"))
    return best.select("driverId", "kind", (-F.col("best.shorter")).alias("length"), F.col("best.first.raceId").alias("firstRaceId"),
                       F.col("best.last.raceId").alias("lastRaceId"))


def race_gaps_by_lap(lap_times: DataFrame) -> DataFrame:
    """Elapsed time of each driver after every lap, with the gaps to the leader and to the driver ahead at that lap.

    A driver with a missing lap has no elapsed time from there on. Windows hold one driver's race or one lap's field.
    """
    laps = lap_times.where(F.col("lap") >= 1).select("raceId", "driverId", "lap", "milliseconds").repartition("raceId", "driverId").dropDuplicates(
        ["raceId", "driverId", "lap"])
    so_far = Window.partitionBy("raceId", "driverId").orderBy("lap")
    timed = laps.select("raceId", "driverId", "lap", F.when(
        F.count("milliseconds").over(so_far) == F.col("lap"), F.sum("milliseconds").over(so_far)).alias("elapsedMs"))
    field = Window.partitionBy("raceId", "lap")
    ahead = F.lag("elapsedMs").over(field.orderBy(F.col("elapsedMs").asc_nulls_last(), "driverId"))
    return timed.select("*", (F.col("elapsedMs") - F.min("elapsedMs").over(field)).alias("gapToLeaderMs"),
                        (F.col("elapsedMs") - ahead).alias("gapAheadMs"))


def qualifying_vs_race_pace(qualifying: DataFrame, lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Mean race lap against best qualifying lap per driver and season, over races with both."""
    times = [F.when(parse_duration(q, None) > 0, parse_duration(q, None)) for q in ("q1", "q2", "q3")]
    best = qualifying.groupBy("raceId", "driverId").agg(F.min(F.least(*times)).alias("q"))
    laps = lap_times.select("raceId", "driverId", "lap", "milliseconds").distinct()
    race = laps.groupBy("raceId", "driverId").agg(F.avg("milliseconds").alias("r"))
    both = best.where("q IS NOT NULL").join(race.where("r IS NOT NULL"), ["raceId", "driverId"]).join(races.select("raceId", "year"), "raceId")
    return both.groupBy("year", "driverId").agg(
        F.count(F.lit(1)).alias("races"), F.avg("q").alias("qualifyingMs"), F.avg("r").alias("raceMs"),
        (F.avg("r") - F.avg("q")).alias("gapMs"), F.avg(F.lit(100) * (F.col("r") - F.col("q")) / F.col("q")).alias("gapPercent"))


def prerace_driver_form(results: DataFrame, races: DataFrame) -> DataFrame:
    """What was known about each entry before its race: starts, recent places, season points, circuit best, team points.

    Every window ends before the row's own race, in order of date and race id, so nothing leaks from the outcome.
    """
    rows = results.select("resultId", "raceId", "driverId", "constructorId", "positionOrder", "points").join(
        races.select("raceId", "year", "date", "circuitId"), "raceId")
    when = ["date", "raceId"]
    before = lambda *keys: Window.partitionBy(*keys).orderBy(*when).rowsBetween(Window.unboundedPreceding, -1)
    recent = lambda key: Window.partitionBy(key).orderBy(*when).rowsBetween(-RECENT, -1)
    race = ["year", "circuitId", *when]
    driver = rows.groupBy("driverId", *race).agg(F.min("positionOrder").alias("place"), F.sum("points").alias("points")).select(
        "driverId", "raceId", F.count(F.lit(1)).over(before("driverId")).alias("starts"), F.avg("place").over(recent("driverId")).alias("recentPlace"),
        F.coalesce(F.sum("points").over(before("driverId", "year")), F.lit(0.0)).alias("seasonPoints"),
        F.min("place").over(before("driverId", "circuitId")).alias("circuitBest"))
    team = rows.groupBy("constructorId", *when).agg(F.sum("points").alias("points")).select(
        "constructorId", "raceId", F.avg("points").over(recent("constructorId")).alias("teamRecentPoints"))
    return rows.join(driver, ["raceId", "driverId"]).join(team, ["raceId", "constructorId"]).select(
        "resultId", "raceId", "driverId", "constructorId", "starts", "recentPlace", "seasonPoints", "circuitBest", "teamRecentPoints")


def retirement_survival(results: DataFrame, races: DataFrame, finish_status: DataFrame) -> DataFrame:
    """Chance that a team's car is free of breakdowns after each lap, per season, with a log-rank test against the other teams.

    Entries without a breakdown are censored at their last lap. One row per lap on which any car of the season broke down and the
    team still has cars; totals over laps are running sums over counts per team and lap, however many entries there are.
    Columns: ``year, constructorId, lap, atRisk, failures, survival, logRank``.
    """
    rows = results.select("raceId", "constructorId", "statusId", F.col("laps").alias("lap")).join(races.select("raceId", "year"), "raceId")
    counts = rows.join(finish_status, "statusId", "left").groupBy("year", "constructorId", "lap").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.coalesce(broke_down(), F.lit(False))).alias("failures"))
    laps = counts.where("failures > 0").select("year", "lap").distinct()
    asked = laps.join(counts.select("year", "constructorId").distinct(), "year").select(
        "year", "constructorId", "lap", F.lit(0).alias("entries"), F.lit(0).alias("failures"), F.lit(True).alias("asked"))
    merged = counts.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("year", "constructorId", "lap").agg(
        F.sum("entries").alias("entries"), F.sum("failures").alias("failures"), F.max("asked").alias("asked"))
    team = Window.partitionBy("year", "constructorId")
    running = merged.withColumn("atRisk", F.sum("entries").over(team.orderBy(F.desc("lap")))).where("asked AND atRisk > 0")
    season = Window.partitionBy("year", "lap")
    n, d, share = F.col("n"), F.col("d"), F.col("atRisk") / F.col("n")
    tested = running.withColumns({"n": F.sum("atRisk").over(season), "d": F.sum("failures").over(season)}).withColumns({
        "excess": F.col("failures") - d * share, "variance": F.when(n > 1, d * share * (1 - share) * (n - d) / (n - 1)).otherwise(0.0)})
    excess, variance = F.sum("excess").over(team), F.sum("variance").over(team)
    return tested.select("year", "constructorId", "lap", "atRisk", "failures",
                         F.product(1 - F.col("failures") / F.col("atRisk")).over(team.orderBy("lap")).alias("survival"),
                         F.when(variance > 1e-12, excess * excess / variance).alias("logRank"))
