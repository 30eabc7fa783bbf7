"""Lap-sequence operators over ``lap_times``.

Lap rows may arrive twice as exact copies; rows equal in ``(raceId, driverId, lap)`` are identical.
A (race, driver) sequence is bounded by the race distance, so windows partitioned by
``(raceId, driverId)`` never build a hot partition, whatever the skew across drivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.numeric import round_ratio
from paddock.functions.text import canonical_text, null_marker
from paddock.operators.seasons import with_season

LAP_KEY = ["raceId", "driverId", "lap"]
SEQUENCE_KEY = ["raceId", "driverId"]


def distinct_laps(lap_times: DataFrame) -> DataFrame:
    """One row per ``(raceId, driverId, lap)``; copies collapse.

    Hash-partitioned on ``(raceId, driverId)`` first: that one shuffle also serves every later window
    or aggregate on the sequence key, because a partitioning on a subset of the grouping keys
    satisfies the grouping.
    """
    return lap_times.repartition(*SEQUENCE_KEY).dropDuplicates(LAP_KEY)


def position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost per driver and race between consecutive recorded laps.

    ``d = next position - this position``; ``positionsLost`` sums positive ``d``, ``positionsGained``
    sums ``-d`` for negative ``d``. Exact copies need no dedupe here: a copy sits next to its twin in
    lap order and contributes ``d = 0``. Columns: ``raceId, driverId, positionsGained, positionsLost``.
    """
    w = Window.partitionBy(*SEQUENCE_KEY).orderBy("lap")
    d = F.lead("position", 1).over(w) - F.col("position")
    steps = lap_times.select(*SEQUENCE_KEY, d.alias("d"))
    return steps.groupBy(*SEQUENCE_KEY).agg(
        F.coalesce(F.sum(F.when(F.col("d") < 0, -F.col("d"))), F.lit(0)).cast("long").alias("positionsGained"),
        F.coalesce(F.sum(F.when(F.col("d") > 0, F.col("d"))), F.lit(0)).cast("long").alias("positionsLost"),
    )


def laps_led_by_race(lap_times: DataFrame) -> DataFrame:
    """Distinct laps in position 1 per ``(raceId, driverId)``: ``raceId, driverId, lapsLed``.

    The position filter reaches the Parquet scan, so only leading laps are read and shuffled.
    """
    led = lap_times.where(F.col("position") == 1).select(*LAP_KEY)
    return led.groupBy(*SEQUENCE_KEY).agg(F.count_distinct("lap").alias("lapsLed"))


def laps_led(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Laps in first place per season and driver, and their share of the season's leading laps.

    One row per ``(year, driverId)`` with laps that season. ``percLapsLed`` is a 0-1 fraction rounded
    half up to 2 places, NULL when the season has no leading lap. Laps of unlisted races are ignored.
    """
    laps = with_season(lap_times.select("raceId", "driverId", "lap", "position"), races)
    led = F.when(F.col("position") == 1, F.struct("raceId", "lap"))
    per_driver = laps.groupBy("year", "driverId").agg(F.count_distinct(led).alias("lapsLed"))
    season_total = F.sum("lapsLed").over(Window.partitionBy("year"))
    return per_driver.select(
        "year", "driverId", "lapsLed", round_ratio(F.col("lapsLed"), season_total, 2).alias("percLapsLed")
    )


def season_overtakes(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Places gained between consecutive laps, summed per season: ``year, positionsGainedSeason``.

    The lap sequences are reduced to one row per (race, driver) before the season join, so the join
    and the final aggregate touch only small inputs.
    """
    per_race = position_changes(lap_times)
    return (
        with_season(per_race, races)
        .groupBy("year")
        .agg(F.sum("positionsGained").cast("long").alias("positionsGainedSeason"))
    )


def lap_time_deltas(lap_times: DataFrame) -> DataFrame:
    """Change from the same driver's previous recorded lap in the race.

    Columns: ``raceId, driverId, lap, milliseconds, prevMs, deltaMs``; ``prevMs`` is NULL on the first
    recorded lap and ``deltaMs`` when either side is NULL.
    """
    w = Window.partitionBy(*SEQUENCE_KEY).orderBy("lap")
    laps = distinct_laps(lap_times.select("raceId", "driverId", "lap", "milliseconds"))
    prev = F.lag("milliseconds", 1).over(w)
    return laps.select(
        "raceId", "driverId", "lap", "milliseconds", prev.alias("prevMs")
    ).withColumn("deltaMs", F.col("milliseconds") - F.col("prevMs"))


def lap_order_arrays(lap_times: DataFrame) -> DataFrame:
    """Running order per ``(raceId, lap)`` as an array of driver ids, sorted by position then driver.

    Copies collapse inside ``collect_set``, which also pre-aggregates map-side; a lap holds one entry
    per car, so each group is small. Columns: ``raceId, lap, cars, runningOrder``.
    """
    grouped = lap_times.groupBy("raceId", "lap").agg(
        F.array_sort(F.collect_set(F.struct("position", "driverId"))).alias("order")
    )
    return grouped.select(
        "raceId",
        "lap",
        F.size("order").cast("long").alias("cars"),
        F.transform("order", lambda s: s["driverId"]).alias("runningOrder"),
    )


def race_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Exact median and best lap per race and driver, leaving out laps with a pit stop.

    ``paceRank`` ranks ``medianMs`` ascending within the race, with gaps. Columns:
    ``raceId, driverId, laps, bestMs, medianMs, paceRank``.
    """
    laps = distinct_laps(lap_times.select("raceId", "driverId", "lap", "milliseconds"))
    stops = pit_stops.select("raceId", "driverId", "lap").distinct()
    clean = laps.join(stops, LAP_KEY, "left_anti")
    per_driver = clean.groupBy(*SEQUENCE_KEY).agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("bestMs"),
        F.median("milliseconds").cast("double").alias("medianMs"),
    )
    w = Window.partitionBy("raceId").orderBy(F.col("medianMs").asc_nulls_last())
    return per_driver.withColumn("paceRank", F.rank().over(w))


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Lap-time pace per stint: the runs of laps between a driver's pit stops in a race.

    A lap's stint is the number of the driver's stops in that race on earlier laps (0 before the
    first stop); laps on which the driver stopped are left out, as they include the stop. Laps and
    stops of one (race, driver) are merged into one lap-ordered sequence and the stop count is a
    running sum over it, so no lap is compared with every stop. Columns:
    ``raceId, driverId, stint, laps, meanMs, stddevMs`` (sample, NULL for a single lap), ``bestMs``.
    """
    laps = lap_times.select(*LAP_KEY, "milliseconds", F.lit(0).alias("_stop")).distinct()
    stops = pit_stops.select(*LAP_KEY, F.lit(None).cast("long").alias("milliseconds"), F.lit(1).alias("_stop")).distinct()
    seq = laps.unionByName(stops)
    # A stop sorts just before the lap row of the same lap, so one ordering serves both the running
    # stop count and the test "the row before is a stop on this lap".
    order = Window.partitionBy(*SEQUENCE_KEY).orderBy("lap", F.desc("_stop"))
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    pitted = (F.lag("lap").over(order) == F.col("lap")) & (F.lag("_stop").over(order) == 1)
    marked = seq.select(
        "*",
        F.sum("_stop").over(before).alias("_stops"),
        F.coalesce(pitted, F.lit(False)).cast("int").alias("_pitted"),
    )
    clean = marked.where((F.col("_stop") == 0) & (F.col("_pitted") == 0))
    return clean.groupBy(*SEQUENCE_KEY, F.col("_stops").cast("int").alias("stint")).agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").cast("double").alias("meanMs"),
        F.stddev_samp("milliseconds").cast("double").alias("stddevMs"),
        F.min("milliseconds").alias("bestMs"),
    )


def overtake_pairs(lap_times: DataFrame, races: DataFrame, pit_stops: DataFrame, stops_since: int = 2011) -> DataFrame:
    """Who passed whom per season: ``year, driverId, passedId, passes, passedBack, trackPasses``.

    A pass turns the order of two drivers around between a lap and the next. The running order of a lap, one entry per car, is
    searched for such pairs in place, so only passes leave it. ``trackPasses`` are those on whose two laps neither driver
    stopped, NULL before ``stops_since``, when stops were not recorded.
    """
    stops = pit_stops.select(*LAP_KEY).distinct().withColumn("stopped", F.lit(True))
    laps = distinct_laps(lap_times.select(*LAP_KEY, "position")).join(stops, LAP_KEY, "left")
    order = Window.partitionBy(*SEQUENCE_KEY).orderBy("lap")
    stopped = F.coalesce("stopped", F.lit(False))
    steps = laps.select(
        *LAP_KEY, F.col("position").alias("before"), F.lead("position").over(order).alias("after"), F.lead("lap").over(order).alias("next"),
        (stopped | F.lead(stopped).over(order)).alias("pit")).where("next = lap + 1")
    lap = steps.groupBy("raceId", "lap").agg(F.collect_list(F.struct("driverId", "before", "after", "pit")).alias("cars"))
    passed = lambda a: F.transform(
        F.filter("cars", lambda b: (a["before"] > b["before"]) & (a["after"] < b["after"])),
        lambda b: F.struct(a["driverId"].alias("driverId"), b["driverId"].alias("passedId"), (~a["pit"] & ~b["pit"]).alias("onTrack")))
    passes = with_season(lap.select("raceId", F.explode(F.flatten(F.transform("cars", passed))).alias("p")), races)
    counts = passes.groupBy("year", "p.driverId", "p.passedId").agg(
        F.count(F.lit(1)).alias("passes"), F.count_if("p.onTrack").alias("trackPasses"))
    back = counts.select("year", F.col("passedId").alias("driverId"), F.col("driverId").alias("passedId"), F.col("passes").alias("passedBack"))
    return counts.join(back, ["year", "driverId", "passedId"], "left").select(
        "year", "driverId", "passedId", "passes", F.coalesce("passedBack", F.lit(0)).alias("passedBack"),
        F.when(F.col("year") >= stops_since, F.col("trackPasses")).alias("trackPasses"))


def tyre_stint_degradation(tyres: DataFrame, lap_times: DataFrame, pit_stops: DataFrame, fuel_ms: int = 60,
                           least_laps: int = 5) -> DataFrame:
    """How much slower laps become within each stint of ``tyres``, beside the stints on the same tyres in that race.

    ``degradationMs`` is the slope of a line through the stint's undisturbed laps, plus ``fuel_ms`` for the fuel burned per lap;
    NULL with fewer than ``least_laps``. Laps with a stop, the lap after one, the first lap and laps over 7% slower than the
    driver's best disturb. Columns: ``raceId, driverId, stint, compound, laps, degradationMs, compoundMs``.
    """
    stops = pit_stops.select(*LAP_KEY, F.lit(None).cast("long").alias("milliseconds"), F.lit(1).alias("stops"))
    rows = lap_times.select(*LAP_KEY, "milliseconds", F.lit(0).alias("stops")).unionByName(stops)
    # One shuffle on the sequence key serves the merge of laps with stops, the running count and the stints.
    laps = rows.repartition(*SEQUENCE_KEY).groupBy(*LAP_KEY).agg(F.max("milliseconds").alias("ms"), F.sum("stops").alias("stops"))
    driver = Window.partitionBy(*SEQUENCE_KEY)
    order = driver.orderBy("lap")
    fresh = (F.lag("lap").over(order) == F.col("lap") - 1) & (F.lag("stops").over(order) > 0)
    marked = laps.select("*", F.coalesce(fresh, F.lit(False)).alias("fresh"), F.min("ms").over(driver).alias("best"), (1 + F.coalesce(
        F.sum("stops").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).cast("int").alias("stint"))
    clean = marked.where("lap > 1 AND stops = 0 AND NOT fresh AND 100 * ms <= 107 * best")
    stints = clean.groupBy(*SEQUENCE_KEY, "stint").agg(F.count(F.lit(1)).alias("laps"), F.regr_slope("ms", "lap").alias("slope"))
    compound = canonical_text(null_marker(F.trim("compound")))
    found = tyres.select(*SEQUENCE_KEY, "stint", compound.alias("compound")).join(stints, [*SEQUENCE_KEY, "stint"], "left").select(
        *SEQUENCE_KEY, "stint", "compound", F.coalesce("laps", F.lit(0)).alias("laps"),
        F.when(F.col("laps") >= least_laps, F.col("slope") + fuel_ms).alias("degradationMs"))
    beside = F.avg("degradationMs").over(Window.partitionBy("raceId", "compound"))
    return found.withColumn("compoundMs", F.when(F.col("compound").isNotNull(), beside))
