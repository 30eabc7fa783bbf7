"""How much of a finishing place is due to the driver and how much to the car, over all seasons at once.

Every driver has one effect for the whole career, every constructor one for each year. Drivers who change teams tie the
seasons together, so the effects are the solution of one sparse least-squares problem with a penalty on their squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.numeric import lenient_int
from paddock.session import cut_lineage

CAR = ["constructorId", "year"]


def driver_and_car_effects(results: DataFrame, races: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """``kind, id, year, entries, effect`` per driver (``year`` NULL) and per constructor and year.

    An entry's score is the mean place of its race's classified entries minus its own. The effects minimise the sum of
    ``(score - driver - car)^2`` plus the sum of their own squares; each is within ``tolerance`` of that solution.

    Given the drivers' effects, a car's effect is a plain mean, so only the drivers' remain to be solved for, by conjugate
    gradients. Their matrix has no eigenvalue below 1, so no error exceeds the length of the residual, where the rounds stop.
    A round is two joins and two sums over one row per driver and car; the driver program sees five sums of it.
    """
    entries = results.select("raceId", "driverId", "constructorId", lenient_int("position").alias("pos")).where("pos IS NOT NULL").join(
        races.select("raceId", "year"), "raceId")
    scored = entries.withColumn("score", F.avg("pos").over(Window.partitionBy("raceId")) - F.col("pos"))
    pairs = cut_lineage(scored.groupBy("driverId", *CAR).agg(F.count("*").alias("n"), F.sum("score").alias("score")))
    cars = cut_lineage(pairs.groupBy(*CAR).agg(F.sum("n").alias("entries"), F.sum("score").alias("total")))
    # What a driver's entries take from the sum over a car's entries.
    shares = cut_lineage(pairs.join(cars, CAR).select("driverId", *CAR, "n", (F.col("n") / (F.col("entries") + 1)).alias("share"),
                                                      "score", "total"))

    drivers = shares.groupBy("driverId").agg(F.sum("n").alias("entries"), F.sum(F.col("score") - F.col("share") * F.col("total")).alias("r"))
    weight = F.col("entries") + 1
    state = drivers.select("driverId", "entries", F.lit(0.0).alias("x"), "r", (F.col("r") / weight).alias("p"))
    while True:
        sums = shares.join(state.select("driverId", "p"), "driverId").groupBy(*CAR).agg(F.sum(F.col("n") * F.col("p")).alias("along"))
        back = shares.join(sums, CAR).groupBy("driverId").agg(F.sum(F.col("share") * F.col("along")).alias("back"))
        state = cut_lineage(state.join(back, "driverId").withColumn("q", weight * F.col("p") - F.col("back")).drop("back"))
        r, p, q = F.col("r"), F.col("p"), F.col("q")
        s = state.agg(F.sum(r * r).alias("rr"), F.sum(p * q).alias("pq"), F.sum(r * r / weight).alias("rz"),
                      F.sum(r * q / weight).alias("rq"), F.sum(q * q / weight).alias("qq")).first()
        if s.rr is None or s.rr <= tolerance**2:
            break
        step = s.rz / s.pq
        turn = (s.rz - 2 * step * s.rq + step * step * s.qq) / s.rz
        state = state.select("driverId", "entries", (F.col("x") + step * p).alias("x"), (r - step * q).alias("r"), "p").withColumn(
            "p", r / weight + turn * p)

    carried = pairs.join(state.select("driverId", "x"), "driverId").groupBy(*CAR).agg(F.sum(F.col("n") * F.col("x")).alias("carried"))
    of_cars = cars.join(carried, CAR).select(
        F.lit("car").alias("kind"), F.col("constructorId").cast("long").alias("id"), F.col("year").cast("int").alias("year"), "entries",
        ((F.col("total") - F.col("carried")) / weight).alias("effect"))
    of_drivers = state.select(F.lit("driver").alias("kind"), F.col("driverId").cast("long").alias("id"), F.lit(None).cast("int").alias("year"),
                              "entries", F.col("x").alias("effect"))
    return of_drivers.union(of_cars)
