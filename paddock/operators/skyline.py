"""Drivers whom nobody beats on every career rate: the candidates for best driver under any weighting.

Drivers with equal rates are one point. Every task first drops the points that others in its partition beat; what is left is
small, and its blocks are compared with each other and then with all points. Tasks return counts, never pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.numeric import lenient_int, round_ratio
from paddock.session import cut_lineage

# The functions below run in Python workers, also on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANCES = ["firstRowChance", "poleChance", "victoryChance", "podiumChance"]
MEANS = ["avgGridStart", "avgFinish"]
#: Points of either side that meet in one task, on average.
BLOCK_FRONT, BLOCK_POINTS = 1_000, 20_000

POINT_SCHEMA = "score array<double>, drivers long"


def beats(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` are no worse than which rows of ``b`` on any score and better on at least one."""
    no_worse, better = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), bool)
    for x, y in zip(a.T, b.T):
        no_worse &= x[:, None] >= y
        better |= x[:, None] > y
    return no_worse & better


def _unbeaten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    front = None
    for batch in batches:
        points = batch if front is None else pd.concat([front, batch], ignore_index=True)
        if points.empty:
            continue
        scores = np.stack(points["score"])
        # Whoever beats a point comes before it in this order, so the first of those left is never beaten.
        left, kept = np.lexsort(scores.T[::-1])[::-1], []
        while len(left):
            kept.append(left[0])
            left = left[1:][~beats(scores[left[:1]], scores[left[1:]])[0]]
        front = points.iloc[kept]
    if front is not None:
        yield front


def _beaten_drivers(front: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
    """How many drivers of ``points`` each row of ``front`` beats."""
    if front.empty or points.empty:
        return front[["score"]].assign(drivers=0)
    won = beats(np.stack(front["score"]), np.stack(points["score"]))
    return front[["score"]].assign(drivers=won @ points["drivers"].to_numpy())


def _rivals(front: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
    """How many drivers of ``points`` beat each row of ``front``."""
    if front.empty or points.empty:
        return front[["score"]].assign(drivers=0)
    lost = beats(np.stack(points["score"]), np.stack(front["score"]))
    return front[["score"]].assign(drivers=points["drivers"].to_numpy() @ lost)


def _in_blocks(front: DataFrame, points: DataFrame, count) -> DataFrame:
    """``score, drivers`` per row of ``front``: the sum of what ``count`` finds against every block of ``points``."""
    blocks, pieces = front.count() // BLOCK_FRONT + 1, points.count() // BLOCK_POINTS + 1
    place, keys = F.xxhash64("score"), ["block", "piece"]
    ours = front.select("score", F.pmod(place, F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece"))
    theirs = points.select("score", "drivers", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(place, F.lit(pieces)).alias("piece"))
    ours, theirs = (side.withColumns({k: F.col(k).cast("long") for k in keys}) for side in (ours, theirs))
    found = ours.groupBy(*keys).cogroup(theirs.groupBy(*keys)).applyInPandas(count, POINT_SCHEMA)
    return found.groupBy("score").agg(F.sum("drivers").alias("drivers"))


def career_skyline(results: DataFrame, min_finishes: int = 5) -> DataFrame:
    """The unbeaten among drivers with at least ``min_finishes`` finishes on the lead lap, and how many others each beats.

    Six rates over all their results decide: chances of a front row, pole, win and podium, where more is better, and mean grid
    and finishing place, where less is. A missing mean is worse than any value. Drivers equal on all six stay together.
    """
    r = results.select("driverId", "grid", "statusId", lenient_int("position").alias("pos"))
    totals = r.groupBy("driverId").agg(
        F.count("*").alias("rows"), F.count_if(F.col("statusId") == 1).alias("finishes"),
        F.count_if(F.col("grid").isin(1, 2)).alias("frontRows"), F.count_if(F.col("grid") == 1).alias("poles"),
        F.count_if(F.col("pos") == 1).alias("wins"), F.count_if(F.col("pos").between(1, 3)).alias("podiums"),
        F.sum("grid").alias("gridSum"), F.count("grid").alias("gridN"), F.sum("pos").alias("posSum"), F.count("pos").alias("posN"))
    shares = [round_ratio(n, "rows", 2, scale=100).alias(c) for n, c in zip(["frontRows", "poles", "wins", "podiums"], CHANCES)]
    means = [round_ratio(s, n, 2).alias(c) for s, n, c in zip(["gridSum", "posSum"], ["gridN", "posN"], MEANS)]
    careers = totals.where(F.col("finishes") >= min_finishes).select(F.col("driverId").cast("long").alias("driverId"), *shares, *means)
    score = F.array(*CHANCES, *[F.coalesce(-F.col(c), F.lit(float("-inf"))) for c in MEANS])
    careers = cut_lineage(careers.withColumn("score", score))

    points = careers.groupBy("score").agg(F.count("*").alias("drivers"))
    front = cut_lineage(points.mapInPandas(_unbeaten, POINT_SCHEMA))
    unbeaten = cut_lineage(_in_blocks(front, front, _rivals).where("drivers = 0"))
    won = _in_blocks(unbeaten, points, _beaten_drivers).withColumnRenamed("drivers", "beaten")
    return careers.join(won, "score").select("driverId", *CHANCES, *MEANS, "beaten")
