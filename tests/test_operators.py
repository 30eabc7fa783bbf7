"""Operators checked against brute force and laws, on built rows and on the sf0.01 tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paddock.operators.complaints import follow_on_incidents
from paddock.operators.intervals import interval_join
from paddock.operators.laps import position_changes
from paddock.operators.seasons import season_finales
from paddock.operators.sketches import approx_lap_time_quantiles, heavy_hitters
from paddock.plans import complaints, racing
from paddock.sources.tables import TableFolder


def test_interval_join_equals_brute_force(spark):
    base = datetime(2015, 3, 1, 22, 0)
    left = [(f"l{i}", base + timedelta(minutes=17 * i)) for i in range(40)] + [("edge", datetime(2015, 3, 1, 23, 59, 59))]
    right = [(f"r{i}", base + timedelta(minutes=11 * i)) for i in range(60)] + [("same", base), ("exact2h", base + timedelta(hours=2))]
    l = spark.createDataFrame(left, "left_id string, left_ts timestamp_ntz")
    r = spark.createDataFrame(right, "right_id string, right_ts timestamp_ntz")
    for same_day in (True, False):
        got = sorted(tuple(x) for x in interval_join(l, r, "left_ts", "right_ts", 7200, same_day).select(
            "left_id", "right_id").collect())
        want = sorted((a, b) for a, ta in left for b, tb in right
                      if ta <= tb <= ta + timedelta(hours=2) and (not same_day or ta.date() == tb.date()))
        assert got == want


def test_interval_join_plan_has_no_nested_loop(spark, sf001):
    df = follow_on_incidents(TableFolder(spark, sf001).complaints)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "In(boro_nm" in plan


def test_position_changes_law(spark, sf001):
    lt = TableFolder(spark, sf001).lap_times
    pc = position_changes(lt)
    ends = lt.groupBy("raceId", "driverId").agg(
        F.min_by("position", "lap").alias("first"), F.max_by("position", "lap").alias("last"))
    bad = pc.join(ends, ["raceId", "driverId"]).where(
        F.col("positionsGained") - F.col("positionsLost") != F.col("first") - F.col("last"))
    assert bad.count() == 0


def test_season_finales_keeps_ties(spark):
    races = spark.createDataFrame([(1, 2000, 9), (2, 2000, 10), (3, 2000, 10), (4, 2001, 2)], "raceId long, year int, round int")
    got = sorted(tuple(r) for r in season_finales(races).collect())
    assert got == [(2000, 2, 10), (2000, 3, 10), (2001, 4, 2)]


def test_quantiles_within_rank_error(spark, sf001):
    lt = TableFolder(spark, sf001).lap_times
    got = {r.raceId: r for r in approx_lap_time_quantiles(lt).collect()}
    pdf = lt.dropDuplicates(["raceId", "driverId", "lap"]).select("raceId", "milliseconds").toPandas()
    for race, g in pdf.groupby("raceId"):
        values = sorted(g["milliseconds"])
        n = len(values)
        tol = max(1, int(0.01 * n))
        for q, col in ((0.5, "p50Ms"), (0.9, "p90Ms")):
            target = -(-int(q * n * 1000) // 1000)
            lo, hi = values[max(0, target - 1 - tol)], values[min(n - 1, target - 1 + tol)]
            assert lo <= getattr(got[race], col) <= hi
        assert got[race].laps == n


def test_heavy_hitters_bounds(spark, sf001):
    c = TableFolder(spark, sf001).complaints
    got = {r.prem_typ_desc: r.approxCount for r in heavy_hitters(c, "prem_typ_desc", 0.01).collect()}
    exact = {r.prem_typ_desc: r["count"] for r in c.groupBy("prem_typ_desc").count().collect()}
    n = sum(exact.values())
    for value, count in exact.items():
        if count >= 0.01 * n:
            assert value in got
        if count < 0.009 * n:
            assert value not in got
    for value, approx in got.items():
        assert abs(approx - exact[value]) <= 0.001 * n


def test_approx_jobs_meet_bounds(spark, sf001):
    for r in racing.approx_season_winners(spark, sf001).collect():
        assert r.withinBound
    exact = {r.addr_pct_cd: r.n for r in TableFolder(spark, sf001).complaints.groupBy("addr_pct_cd").agg(
        F.count_distinct("ky_cd").alias("n")).collect()}
    for r in complaints.approx_distinct_offenses_by_precinct(spark, sf001).collect():
        e = exact[r.addr_pct_cd]
        assert abs(r.approxCodes - e) <= (1 if e <= 20 else 0.05 * e)
    c = TableFolder(spark, sf001).complaints
    from paddock.functions.timestamps import parse_date
    exact_days = {r.d: r.n for r in c.groupBy(parse_date("cmplnt_fr_dt").alias("d")).agg(
        F.count_distinct("cmplnt_num").alias("n")).collect()}
    for r in complaints.approx_daily_distinct_complaints(spark, sf001).collect():
        e = exact_days[r.start_date]
        assert abs(r.approxComplaints - e) <= (2 if e <= 40 else 0.05 * e)


def test_plans_have_no_python_evaluation(spark, sf001):
    for job in (racing.constructor_dominance, racing.driver_consistency, racing.season_driver_report,
                racing.season_excitement, racing.best_driver, complaints.follow_on_pair_counts,
                complaints.complaints_by_borough_hour):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_latest_version_against_pandas(spark, odd):
    c = TableFolder(spark, odd).complaints
    got = {r.cmplnt_num: (r.rpt_dt, r.versions) for r in complaints.latest_complaint_version(spark, odd).collect()}
    pdf = c.toPandas()
    pdf["key"] = pd.to_datetime(pdf["rpt_dt"], format="%m/%d/%Y", errors="coerce").fillna(pd.Timestamp("1900-01-01"))
    distinct = pdf.drop(columns=["key"]).drop_duplicates()
    versions = distinct.groupby("cmplnt_num").size()
    latest = pdf.sort_values("key").groupby("cmplnt_num")["key"].max()
    assert set(got) == set(versions.index)
    for num, (rpt, n) in got.items():
        assert n == versions[num]
        key = pd.to_datetime(rpt, format="%m/%d/%Y", errors="coerce")
        assert (pd.Timestamp("1900-01-01") if pd.isna(key) else key) == latest[num]


def test_fingerprint_tells_null_positions_apart(spark):
    from paddock.operators.complaints import fingerprint

    # Made-up complaint records for the test: the same text in different fields, NULL elsewhere.
    cols = ["a", "b", "c"]
    df = spark.createDataFrame([("x", None, "y"), (None, "x", "y"), ("x", "y", None), ("x", None, "y")],
                               "a string, b string, c string")
    fps = [r.fp for r in df.select(fingerprint(cols).alias("fp")).collect()]
    assert len(set(fps[:3])) == 3 and fps[0] == fps[3]


def test_interval_join_with_a_hot_bucket(spark):
    """Most rows share one bucket; the pairs equal brute force."""
    base = datetime(2016, 7, 9, 12, 0)
    left = [(f"l{i}", base + timedelta(seconds=i % 7)) for i in range(300)] + [("late", base + timedelta(hours=9))]
    right = [(f"r{i}", base + timedelta(seconds=7198 + i % 9)) for i in range(200)] + [("early", base - timedelta(seconds=1))]
    l = spark.createDataFrame(left, "left_id string, left_ts timestamp_ntz")
    r = spark.createDataFrame(right, "right_id string, right_ts timestamp_ntz")
    got = interval_join(l, r, "left_ts", "right_ts", 7200).select("left_id", "right_id").collect()
    want = [(a, b) for a, s in left for b, t in right if timedelta(0) <= t - s <= timedelta(hours=2)]
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("same_day", [True, False])
def test_follow_on_counts_equal_brute_force(spark, same_day):
    """Made-up complaints: gaps of exactly two hours, none, repeats and midnight."""
    from paddock.operators.complaints import follow_on_pair_counts
    from paddock.sources.schemas import COMPLAINT_COLUMNS

    times = [(1, "10:00:00"), (1, "12:00:00"), (1, "12:00:01"), (1, "23:30:00"), (2, "00:30:00"), (2, "01:30:00"), (2, "01:30:01"), (3, "05:00:00")]
    rows = [(f"{boro}{i}", f"05/0{d}/2015", t, boro) for boro in ("NORTHGATE", "EASTFIELD") for i, (d, t) in enumerate(times)]
    df = spark.createDataFrame(rows + rows[:9], "cmplnt_num string, cmplnt_fr_dt string, cmplnt_fr_tm string, boro_nm string")
    df = df.select("*", *[F.lit(None).cast("string").alias(c) for c in COMPLAINT_COLUMNS if c not in df.columns])
    at = lambda r: datetime.strptime(f"{r[1]} {r[2]}", "%m/%d/%Y %H:%M:%S")
    want = {(a[0], at(a)): sum(b[3] == "EASTFIELD" and timedelta(0) <= at(b) - at(a) <= timedelta(hours=2) and (not same_day or a[1] == b[1])
                               for b in rows) for a in rows if a[3] == "NORTHGATE"}
    result = follow_on_pair_counts(df, same_day=same_day)
    assert {(r.left_id, r.left_ts): r.followOns for r in result.collect()} == want


def test_leader_timeline_keeps_unlisted_races(spark):
    from paddock.operators.summaries import championship_leader_timeline

    standings = spark.createDataFrame([(1, 5, 10.0, 1), (1, 6, 4.0, 2), (9, 6, 3.0, 1)], "raceId long, driverId long, points double, position int")
    races = spark.createDataFrame([(1, 2000, 1)], "raceId long, year int, round int")
    rows = {r.raceId: r for r in championship_leader_timeline(standings, races).collect()}
    assert set(rows) == {1, 9} and rows[9].year is None and rows[9].leaderId == 6 and rows[9].leaderChanged is False


@pytest.mark.parametrize("within", [3600, 86400])
def test_repeat_places_against_python(spark, odd, within):
    from paddock.operators.complaints import repeat_places

    from .test_functions import _python_wall_clock

    c = TableFolder(spark, odd).complaints
    got = {(r.addr_pct_cd, r.prem_typ_desc): (r.complaints, r.repeats) for r in repeat_places(c, within).collect()}
    places = {}
    for r in c.select("addr_pct_cd", "prem_typ_desc", "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm").collect():
        ts = _python_wall_clock(r.cmplnt_fr_dt, r.cmplnt_fr_tm)
        if r.addr_pct_cd is not None and ts is not None:
            places.setdefault((r.addr_pct_cd, r.prem_typ_desc), set()).add((ts, r.cmplnt_num))
    want = {}
    for key, items in places.items():
        seq = sorted(items)
        repeats = sum(1 for a, b in zip(seq, seq[1:]) if (b[0] - a[0]).total_seconds() <= within)
        want[key] = (len(seq), repeats)
    assert got == want


def test_peak_concurrent_incidents_moves_each_incident_once(spark):
    """Made-up incidents with repeats, NULLs, invalid ends and ends on later days, against a count at every start."""
    import random
    from datetime import datetime, timedelta

    from paddock.operators.complaints import peak_concurrent_incidents

    rng, rows = random.Random(7), []
    for i in range(300):
        start = datetime(2015, 5, rng.randrange(1, 5), rng.choice([0, 12, 23]), rng.choice([0, 59]), rng.choice([0, 59]))
        end = start + timedelta(seconds=rng.choice([-5, 0, 1, 3600, 86400, 200000]))
        rows.append((str(i // 2) if i % 30 else None, f"{start:%m/%d/%Y}", f"{start:%H:%M:%S}", f"{end:%m/%d/%Y}" if i % 7 else rng.choice([None, "", "02/30/2015"]),
                     f"{end:%H:%M:%S}", rng.choice(["1", "2", " 2", None])))
    rows += rows[:60] + [("x", None, "10:00:00", None, None, "1"), ("y", "05/01/2005", "10:00:00", None, None, "1")]
    names = ["cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", "cmplnt_to_dt", "cmplnt_to_tm", "addr_pct_cd"]
    found = peak_concurrent_incidents(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names)))

    def at(day, time):
        try:
            return datetime.strptime(f"{day} {time}", "%m/%d/%Y %H:%M:%S")
        except ValueError:
            return None

    incidents = set()
    for number, *times, precinct in rows:
        start, end = at(*times[:2]), at(*times[2:])
        if start and start.year >= 2006:
            incidents.add((number, precinct, start, end if end and end >= start else start + timedelta(hours=2)))
    want = {}
    for _, precinct, start, _ in incidents:
        n = sum(p == precinct and s <= start <= e for _, p, s, e in incidents)
        started, best = want.get((precinct, start.date()), (0, (0, start)))
        want[precinct, start.date()] = started + 1, min(best, (-n, start))
    assert {(r.precinct, r.day): (r.started, (-r.peak, r.peak_ts)) for r in found.collect()} == want
    # One exchange deals incidents to their days, one the days to their precincts.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.rpartition("Initial Plan")[2].count("Exchange hashpartitioning") == 2


def test_near_repeats_around_the_globe(spark):
    """Made-up places at high latitudes and on both sides of the date line, against all pairs."""
    import math
    import random

    from paddock.operators.complaints import near_repeats

    rng, rows = random.Random(3), []
    for i in range(400):
        lat, lon = rng.choice([(0.0, 180.0), (60.0, 10.0), (-84.0, -180.0), (89.999, 50.0), (40.7, -73.9)])
        lat, lon = min(90.0, lat + rng.uniform(-0.008, 0.008)), lon + rng.uniform(-0.01, 0.01) / math.cos(math.radians(min(lat, 89.9)))
        rows.append((str(i), f"05/{rng.randrange(1, 29):02d}/2015", "10:00:00", "1", str(lat), str((lon + 180) % 360 - 180)))
    df = spark.createDataFrame(rows, "cmplnt_num string, cmplnt_fr_dt string, cmplnt_fr_tm string, ky_cd string, latitude string, longitude string")

    def metres(a, b):
        p, q, s, t = (math.radians(float(x)) for x in (a[4], b[4], a[5], b[5]))
        return 2 * 6371000 * math.asin(min(1, math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((s - t) / 2) ** 2)))

    want = {a[0]: sum(b[1] < a[1] and metres(a, b) <= 500 for b in rows) for a in rows}
    assert {r.cmplnt_num: r.priors for r in near_repeats(df).collect()} == want and sum(want.values()) > 100


def test_near_repeats_of_complaints_with_several_rows(spark, capsys):
    """Made-up complaints that change their place or start under the same number, against all pairs."""
    import math
    import random
    import re

    from paddock.operators.complaints import near_repeats

    rng = random.Random(5)
    rows = [(str(rng.randrange(250)), f"05/{rng.randrange(1, 29):02d}/2015", "10:00:00", rng.choice("112") if i % 40 else None,
             str(40.7 + rng.uniform(0, 0.02)), str(-73.9 + rng.uniform(0, 0.02))) for i in range(400)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "cmplnt_num string, cmplnt_fr_dt string, cmplnt_fr_tm string, ky_cd string, latitude string, longitude string")

    def metres(a, b):
        p, q, s, t = (math.radians(float(x)) for x in (a[4], b[4], a[5], b[5]))
        return 2 * 6371000 * math.asin(math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((s - t) / 2) ** 2))

    want = {}
    for a in rows:
        found = want.setdefault((a[0], a[1], a[3]), {})
        for b in rows:
            if a[3] and a[3] == b[3] and b[1] < a[1] and a[0] != b[0] and metres(a, b) <= 500:
                found[b[0]] = max(b[1], found.get(b[0], ""))
    got = near_repeats(df)
    result = {(r.cmplnt_num, f"{r.start_ts:%m/%d/%Y}", r.ky_cd): (r.priors, r.last_prior_ts and f"{r.last_prior_ts:%m/%d/%Y}") for r in got.collect()}
    assert result == {k: (len(v), max(v.values(), default=None)) for k, v in want.items()} and got.count() == len(want)
    # Candidate pairs are never rows of a join, which would move every complaint into many squares.
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()
    # Rows move to their places without a second copy of the keys.
    got.explain("formatted")
    shuffled = [columns.split(", ") for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)]
    assert any("region" in str(columns) for columns in shuffled) and all(len(columns) == len(set(columns)) for columns in shuffled)


def test_regions_copy_few_events(spark):
    from pyspark.sql import functions as F

    from paddock.operators.nearby import in_regions

    events = spark.range(20000).select("id", (F.rand(1) * 4e8).cast("long").alias("sec"), (F.rand(2) * 180 - 90).alias("lat"), (F.rand(3) * 360 - 180).alias("lon"))
    placed = in_regions(events, 28 * 86400, 500.0)
    assert placed.where("home").count() == 20000 and 20000 < placed.count() < 26000


def test_yearly_report_keeps_no_table_of_numbers(spark):
    """Repeated numbers count once in every total, and no aggregation is keyed by complaint number."""
    import re

    from paddock.operators.complaints import yearly_report

    rows = [("1", "01/01/2015", "A", "X"), ("1", "02/01/2015", "a ", "Y"), ("1", "01/01/2015", None, "X"), ("1", "01/01/2016", "A", "X"),
            ("2", "01/01/2015", "A", "X"), ("2", "01/01/2015", "A", "X"), ("3", "13/01/2015", "A", "X")]
    report = yearly_report(spark.createDataFrame(rows, "cmplnt_num string, cmplnt_fr_dt string, boro_nm string, law_cat_cd string"))
    got = {(r.year, r.borough, r.law_cat_cd, r.allBoroughs, r.allCategories): (r.complaints, r.previous) for r in report.collect()}
    assert got == {
        (2015, "A", "X", False, False): (2, 0), (2015, "A", "Y", False, False): (1, 0), (2015, None, "X", False, False): (1, 0),
        (2015, "A", None, False, True): (2, 0), (2015, None, None, False, True): (1, 0), (2015, None, "X", True, False): (2, 0),
        (2015, None, "Y", True, False): (1, 0), (2015, None, None, True, True): (2, 0), (2016, "A", "X", False, False): (1, 2),
        (2016, "A", None, False, True): (1, 2), (2016, None, "X", True, False): (1, 2), (2016, None, None, True, True): (1, 2)}
    assert not re.search(r"Aggregate\(keys=\[[^\]]*cmplnt_num", report._jdf.queryExecution().executedPlan().toString())
