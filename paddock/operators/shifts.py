"""Days on which the level of complaints in a precinct shifted, and by how much.

Daily counts are cut into periods of constant level by optimal partitioning: the division with the lowest total cost of all, not
a greedy one. Starts that can no longer begin a best period are dropped on the way, which keeps the work near linear.
"""

from __future__ import annotations

import math
import sys
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.timestamps import parse_date
from paddock.operators.complaints import FIRST_VALID_YEAR, LAST_VALID_YEAR

# The functions below run in Python workers, also on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PERIOD_SCHEMA = "precinct string, first_day date, last_day date, complaints long, perDay double, changePercent double"


def period_starts(counts: np.ndarray, penalty: float) -> list[int]:
    """First days of the periods with the lowest total cost: ``penalty - 2 * s * ln(s / n)`` for ``s`` complaints in ``n`` days."""
    # Between two days of equal counts the cost is concave in the place of the cut, so no cut there is the best one.
    edges = np.concatenate([[0], np.flatnonzero(np.diff(counts)) + 1, [len(counts)]])
    total = np.concatenate([[0], np.cumsum(counts)])[edges]
    cost, begin = np.zeros(len(edges)), np.zeros(len(edges), int)
    starts = np.array([0])
    for end in range(1, len(edges)):
        s = total[end] - total[starts]
        fit = cost[starts] - 2 * s * np.log(np.maximum(s, 1) / (edges[end] - edges[starts]))
        best = int(np.argmin(fit))
        cost[end], begin[end] = fit[best] + penalty, starts[best]
        # A start that is no better than a new period from here on never will be.
        starts = np.append(starts[fit < cost[end]], end)
    found, end = [], len(edges) - 1
    while end:
        end = int(begin[end])
        found.append(int(edges[end]))
    return found[::-1]


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    first, n = days["first"].iloc[0], int(days["days"].iloc[0])
    counts = np.zeros(n, np.int64)
    counts[days["day"].to_numpy()] = days["complaints"].to_numpy()
    starts = period_starts(counts, 3 * math.log(n))
    ends = [*starts[1:], n]
    sums = np.add.reduceat(counts, starts)
    level = sums / (np.array(ends) - starts)
    before = np.concatenate([[0.0], level[:-1]])
    change = [100 * (now - old) / old if old else None for now, old in zip(level.tolist(), before.tolist())]
    return pd.DataFrame({
        "precinct": days["precinct"].iloc[0], "first_day": [first + timedelta(days=a) for a in starts],
        "last_day": [first + timedelta(days=b - 1) for b in ends], "complaints": sums, "perDay": level,
        "changePercent": pd.Series(change, dtype=object)})


def complaint_change_points(complaints: DataFrame) -> DataFrame:
    """One row per precinct and period of constant level, with the change in percent from the period before.

    A day counts its distinct complaint numbers. All precincts (NULL is one, too) span the same days, from the first to the last of
    the log. A task holds the daily counts of one precinct, at most one per day of the valid years.
    """
    day = parse_date("cmplnt_fr_dt")
    log = complaints.select(F.col("addr_pct_cd").alias("precinct"), day.alias("date"), "cmplnt_num").where(
        F.year("date").between(FIRST_VALID_YEAR, LAST_VALID_YEAR))
    first, last = log.agg(F.min("date")).scalar(), log.agg(F.max("date")).scalar()
    counts = log.groupBy("precinct", "date").agg(F.count_distinct("cmplnt_num").alias("complaints"))
    days = counts.withColumns({"first": first, "last": last}).select(
        "precinct", F.datediff("date", "first").alias("day"), "complaints", "first", (F.datediff("last", "first") + 1).alias("days"))
    # A number of partitions of its own keeps the few small rows from being merged into one task.
    parts = int(complaints.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return days.repartition(parts, "precinct").groupBy("precinct").applyInPandas(_periods, PERIOD_SCHEMA)
