"""Race-by-race Elo ratings from classified finishing orders.

Ratings evolve in calendar order, so seasons follow one another: each season's races are replayed on the ratings carried over
from the season before. Drivers only ever meet inside their own championship, so the driver-race graph falls apart into
independent components, and a task holds one season of one of them, with one rating per driver.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.numeric import lenient_int
from paddock.operators.graphs import connected_components, star_edges
from paddock.session import cut_lineage

# The per-group functions below run in Python workers; shipping this module by value lets them
# run on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START_RATING = 1500.0
K_FACTOR = 32.0
SCALE = 400.0

SEASONS_PER_JOB = 8

ELO_SCHEMA = "component long, driverId long, rating double, ratedRaces long"


def replay_elo(races: pd.DataFrame, ratings: pd.DataFrame) -> pd.DataFrame:
    """``ratings`` after ``races``, in order of ``(date, raceId)``; all changes of a race apply at once."""
    pdf = races.sort_values(["date", "raceId", "driverId"], kind="mergesort")
    index = {d: i for i, d in enumerate(ratings["driverId"])}
    rating, rated = ratings["rating"].to_numpy(copy=True), ratings["ratedRaces"].to_numpy(copy=True)
    for _, race in pdf.groupby(["date", "raceId"], sort=False, dropna=False):
        cls = race[race["pos"].notna()]
        n = len(cls)
        if n < 2:
            continue
        idx = np.array([index[d] for d in cls["driverId"].to_numpy()])
        pos = cls["pos"].to_numpy(dtype=float)
        r = rating[idx]
        expected = 1.0 / (1.0 + 10.0 ** ((r[None, :] - r[:, None]) / SCALE))
        score = np.where(pos[:, None] < pos[None, :], 1.0, np.where(pos[:, None] == pos[None, :], 0.5, 0.0))
        np.fill_diagonal(expected, 0.0)
        np.fill_diagonal(score, 0.0)
        rating[idx] = r + K_FACTOR / (n - 1) * (score - expected).sum(axis=1)
        rated[idx] += 1
    return ratings.assign(rating=rating, ratedRaces=rated)


def elo_ratings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Final Elo rating and the number of rated races of every driver in ``results``.

    The driver program only steps through the years; ratings are stored every ``SEASONS_PER_JOB`` of them.
    """
    entries = results.select("raceId", "driverId", lenient_int("position").alias("pos")).join(
        races.select("raceId", "date", F.substring("date", 1, 4).alias("season")), "raceId", "left")
    drivers = entries.select(F.col("driverId").alias("id")).distinct()
    edges = star_edges(entries.select("raceId", "driverId"), ["raceId"], "driverId")
    components = connected_components(drivers, edges, "driverId")
    classified = cut_lineage(entries.where("pos IS NOT NULL").join(components, "driverId"))
    ratings = components.select("component", "driverId", F.lit(START_RATING).alias("rating"), F.lit(0).cast("long").alias("ratedRaces"))
    seasons = [r.season for r in classified.select("season").distinct().orderBy(F.asc_nulls_last("season")).collect()]
    for n, season in enumerate(seasons, 1):
        raced = classified.where(F.col("season").eqNullSafe(season)).select(F.col("component").alias("of"), "raceId", "date", "driverId", "pos")
        ratings = raced.groupBy("of").cogroup(ratings.groupBy("component")).applyInPandas(replay_elo, ELO_SCHEMA)
        if n % SEASONS_PER_JOB == 0:
            ratings = cut_lineage(ratings)
    return ratings.drop("component")
