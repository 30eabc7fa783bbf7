"""The all-time ranking and the SQL functions, checked against their parts and plain pandas."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import pandas as pd
from pyspark.sql import functions as F

from paddock.functions.durations import format_duration, parse_duration
from paddock.operators import reports
from paddock.plans import catalog
from paddock.sources.tables import TableFolder


def pandas_rank(values: pd.Series, direction: str) -> pd.Series:
    """rank() with gaps; NULL first ascending and last descending."""
    out = []
    for v in values:
        if direction == "asc":
            better = values.isna().sum() if not pd.isna(v) else 0
            better += (values < v).sum() if not pd.isna(v) else 0
        else:
            better = (values > v).sum() if not pd.isna(v) else values.notna().sum()
        out.append(int(better) + 1)
    return pd.Series(out, index=values.index)


def test_sql_duration_functions_agree_with_columns(spark, sf001):
    out = catalog.sql_duration_functions(spark, sf001)
    check = out.select(
        "fastestLapMs", parse_duration("fastestLapTime").alias("expectMs"),
        "bestLap", format_duration("bestLapMs").alias("expectText"))
    assert check.where(~F.col("fastestLapMs").eqNullSafe(F.col("expectMs"))).count() == 0
    assert check.where(~F.col("bestLap").eqNullSafe(F.col("expectText"))).count() == 0
    laps = TableFolder(spark, sf001).lap_times.toPandas()
    best = laps.groupby(["raceId", "driverId"])["milliseconds"].min()
    for r in out.where(F.col("bestLapMs").isNotNull()).collect():
        assert best[(r.raceId, r.driverId)] == r.bestLapMs
    assert out.count() == TableFolder(spark, sf001).results.count()


def test_season_report_half_points(spark, sf001):
    t = TableFolder(spark, sf001)
    truncated = reports.season_driver_report(t.races, t.lap_times, t.results, t.drivers).toPandas().set_index("driverId")
    exact = reports.season_driver_report(t.races, t.lap_times, t.results, t.drivers,
                                         truncate_points=False).toPandas().set_index("driverId")
    season = t.races.where("year = 2021").select("raceId")
    pts = t.results.join(season, "raceId", "left_semi").groupBy("driverId").agg(F.sum("points").alias("p")).toPandas()
    for r in pts.itertuples():
        assert abs(exact.loc[r.driverId, "champPoints"] - r.p) < 1e-9
        assert truncated.loc[r.driverId, "champPoints"] <= r.p + 1e-9


def half_up(num, den, places="0.01") -> float:
    return float((Decimal(int(num)) / Decimal(int(den))).quantize(Decimal(places), ROUND_HALF_UP)) if den else 0.0


def test_season_report_metrics_by_value(spark, sf001):
    """All metrics of the season report against plain Python."""
    t = TableFolder(spark, sf001)
    races = {r.raceId for r in t.races.where("year = 2021").collect()}
    rows, laps = defaultdict(list), defaultdict(dict)
    for r in t.results.collect():
        if r.raceId in races:
            rows[r.driverId].append((int(r.points), int(r.position) if r.position.isdigit() else None, r.grid))
    for r in t.lap_times.collect():
        if r.raceId in races:
            laps[r.driverId, r.raceId][r.lap] = r.position
    average = {d: half_up(sum(p for p, _, _ in x), len(x)) for d, x in rows.items()}
    all_led = sum(p == 1 for x in laps.values() for p in x.values())
    got = {r.driverId: r for r in reports.season_driver_report(t.races, t.lap_times, t.results, t.drivers).collect()}
    assert set(got) == set(rows)
    for d, x in rows.items():
        places = [p for _, p, _ in x if p is not None]
        podiums = sum(p <= 3 for p in places)
        steps = [[b - a for a, b in pairwise(v for _, v in sorted(seq.items()))] for (driver, _), seq in laps.items() if driver == d]
        lost, won = (sum(max(0, sign * s) for race in steps for s in race) for sign in (1, -1))
        led = sum(p == 1 for (driver, _), seq in laps.items() if driver == d for p in seq.values())
        delta = sum(p - g for _, p, g in x if p is not None)
        want = (sum(p for p, _, _ in x), average[d], half_up(round(100 * average[d]), round(100 * max(average.values()))), podiums,
                half_up(podiums, len(x)), half_up(sum(places), len(places)), half_up(delta, len(places)), half_up(lost, len(steps)),
                half_up(won, len(steps)), lost, won, led, half_up(led, all_led))
        assert tuple(got[d])[2:] == want, d


def test_fractional_points_are_averaged_whole(spark):
    results = spark.createDataFrame([(1, 7, 0.3, 1, "1"), (2, 7, 0.4, 1, "2")], "raceId long, driverId long, points double, grid int, position string")
    races = spark.createDataFrame([(1, 2021, 1), (2, 2021, 2)], "raceId long, year int, round int")
    laps = spark.createDataFrame([], "raceId long, driverId long, lap int, position int, milliseconds long")
    drivers = spark.createDataFrame([(7, "ABC")], "driverId long, code string")
    row = reports.season_driver_report(races, laps, results, drivers, truncate_points=False).first()
    assert (row.champPoints, row.averagePoints) == (0.7, 0.35)
