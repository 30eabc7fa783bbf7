"""Driver and car effects against a dense solver, change points against plain dynamic programming, the skyline on odd rows."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest

from paddock.operators.effects import driver_and_car_effects
from paddock.operators.shifts import complaint_change_points, period_starts
from paddock.operators.skyline import career_skyline
from paddock.plans import complaints, racing

from .conftest import duck

RESULTS = "raceId long, driverId long, constructorId long, grid int, position string, statusId long"
LOG = "cmplnt_num string, addr_pct_cd string, cmplnt_fr_dt string"


def dense_effects(entries) -> dict:
    """``(kind, id, year) -> effect`` from rows of race, driver, constructor, year and place."""
    places = {}
    for race, *_, place in entries:
        places.setdefault(race, []).append(place)
    keys = sorted({("driver", d, 0) for _, d, _, _, _ in entries} | {("car", c, y) for _, _, c, y, _ in entries})
    at, a, b = {k: i for i, k in enumerate(keys)}, np.eye(len(keys)), np.zeros(len(keys))
    for race, d, c, y, place in entries:
        pair, score = [at["driver", d, 0], at["car", c, y]], np.mean(places[race]) - place
        a[np.ix_(pair, pair)] += 1
        b[pair] += score
    return dict(zip(keys, np.linalg.solve(a, b)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_effects_equal_a_dense_solver(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    entries = duck(data_dir).execute("""SELECT x.raceId, driverId, constructorId, year, CAST(position AS INT) FROM results x
        JOIN races r ON r.raceId = x.raceId WHERE regexp_full_match(position, '[0-9]+')""").fetchall()
    want = dense_effects(entries)
    got = {(r.kind, r.id, r.year or 0): r for r in racing.driver_and_car_effects(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[k].effect - want[k]) for k in want) < 1e-4
    assert sum(r.entries for k, r in got.items() if k[0] == "car") == len(entries)


def test_effects_without_classified_entries(spark):
    results = spark.createDataFrame([(1, 1, 1, 1, "\\N", 5)], RESULTS)
    races = spark.createDataFrame([(1, 2000)], "raceId long, year int")
    assert driver_and_car_effects(results, races).collect() == []


def cost(counts, penalty) -> float:
    s = sum(counts)
    return penalty - (2 * s * math.log(s / len(counts)) if s else 0)


def test_periods_have_the_lowest_cost():
    rng = np.random.default_rng(1)
    for level in ([3], [0, 4, 1], [2, 9, 0, 0, 5]):
        counts = np.concatenate([rng.poisson(x, 25) for x in level])
        penalty, best = 3 * math.log(len(counts)), [0.0]
        for end in range(1, len(counts) + 1):
            best.append(min(best[a] + cost(counts[a:end].tolist(), penalty) for a in range(end)))
        starts = period_starts(counts, penalty)
        found = sum(cost(counts[a:b].tolist(), penalty) for a, b in zip(starts, [*starts[1:], len(counts)]))
        assert found == pytest.approx(best[-1])


def test_planted_shift_is_found(spark):
    # A made-up log: two complaints a day, then eight; another precinct with a single one; repeated and bad rows.
    first = date(2020, 1, 1)
    rows = [(f"{d}-{i}", "7", (first + timedelta(days=d)).strftime("%m/%d/%Y")) for d in range(80) for i in range(2 if d < 50 else 8)]
    odd = [("x", None, "01/03/2020"), ("y", "7", "02/30/2020"), ("z", "7", "01/01/1999"), ("w", "7", None)]
    got = complaint_change_points(spark.createDataFrame(rows + rows[:90] + odd, LOG)).orderBy("precinct", "first_day").collect()
    of_7 = [tuple(r)[1:] for r in got if r.precinct == "7"]
    shift = date(2020, 2, 20)
    assert of_7 == [(first, shift - timedelta(days=1), 100, 2.0, None), (shift, date(2020, 3, 20), 240, 8.0, 300.0)]
    alone = [r for r in got if r.precinct is None]
    assert sum(r.complaints for r in alone) == 1 and alone[0].first_day == first and alone[-1].last_day == date(2020, 3, 20)
    assert complaint_change_points(spark.createDataFrame([], LOG)).collect() == []


def test_periods_cover_the_log(spark, sf001):
    got = complaints.complaint_change_points(spark, sf001).toPandas()
    want = duck(sf001).execute("""SELECT count(*) FROM (SELECT DISTINCT addr_pct_cd, cmplnt_fr_dt, cmplnt_num FROM complaints
        WHERE year(try_strptime(cmplnt_fr_dt, '%m/%d/%Y')) BETWEEN 2006 AND 2023)""").fetchone()[0]
    assert got["complaints"].sum() == want
    spans = got.groupby("precinct", dropna=False).agg(a=("first_day", "min"), b=("last_day", "max"))
    assert spans["a"].nunique() == spans["b"].nunique() == 1


def test_skyline_keeps_equals_and_ranks_missing_last(spark):
    def career(driver, grid, place):
        return [(race, driver, 1, grid, place, 1) for race in range(5)]

    rows = career(1, 1, "2") + career(2, 1, "2") + career(3, 4, "1") + career(4, 5, "6") + career(5, 1, "\\N") + career(6, 1, "1")[:4]
    got = {r.driverId: r.beaten for r in career_skyline(spark.createDataFrame(rows, RESULTS)).collect()}
    assert got == {1: 2, 2: 2, 3: 1}
    assert career_skyline(spark.createDataFrame([], RESULTS)).collect() == []
