"""Graph jobs and ratings against plain-Python versions computed from the same collected rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from paddock.functions.numeric import lenient_int
from paddock.operators import graphs
from paddock.operators.seasons import with_season
from paddock.plans import racing
from paddock.sources.tables import TableFolder


def test_components_match_union_find(spark, sf001):
    t = TableFolder(spark, sf001)
    members = with_season(t.results.select("raceId", "driverId", "constructorId"), t.races).select(
        "year", "constructorId", "driverId").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    teams = {}
    for r in members:
        find(r.driverId)
        teams.setdefault((r.year, r.constructorId), []).append(r.driverId)
    for drivers in teams.values():
        for d in drivers[1:]:
            a, b = find(drivers[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for d in parent:
        groups.setdefault(find(d), []).append(d)
    want = {d: (min(g), len(g)) for g in groups.values() for d in g}
    got = {r.driverId: (r.componentId, r.componentSize) for r in racing.teammate_components(spark, sf001).collect()}
    assert got == want


def test_components_with_hubs_and_frequent_labels(spark, monkeypatch):
    monkeypatch.setattr(graphs, "HOT_ROWS", 5)
    star, chain = [(1000 + i, 7) for i in range(300)], [(2000 + i, 2001 + i) for i in range(40)]
    edges = spark.createDataFrame([*star, *chain, (1, 1299)], "src long, dst long")
    vertices = edges.select(F.col("src").alias("id")).union(edges.select("dst")).union(spark.createDataFrame([(5,)], "id long"))
    got = {r.id: r.component for r in graphs.connected_components(vertices, edges).collect()}
    assert got == {1: 1, 5: 5, 7: 1} | {1000 + i: 1 for i in range(300)} | {2000 + i: 2000 for i in range(41)}


def test_pagerank_matches_dense_power_iteration(spark, sf001):
    t = TableFolder(spark, sf001)
    rows = t.results.select("raceId", "constructorId", "driverId", lenient_int("position").alias("pos")).collect()
    nodes = sorted({r.driverId for r in rows})
    index = {d: i for i, d in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    teams = {}
    for r in rows:
        if r.pos is not None:
            teams.setdefault((r.raceId, r.constructorId), []).append((r.driverId, r.pos))
    for entries in teams.values():
        for a, pa in entries:
            for b, pb in entries:
                if pa > pb:
                    w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = x[out == 0].sum()
        flow = (x[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        x = (0.15 + 0.85 * dangling) / n + 0.85 * flow
    got = {r.driverId: r for r in racing.teammate_pagerank(spark, sf001).collect()}
    assert abs(sum(r.score for r in got.values()) - 1.0) < 1e-9
    for d, i in index.items():
        assert abs(got[d].score - x[i]) < 1e-8
        assert got[d].wins == int(w[:, i].sum()) and got[d].losses == int(w[i].sum())


def test_elo_conserves_rating_and_matches_replay(spark, sf001):
    t = TableFolder(spark, sf001)
    got = {r.driverId: r for r in racing.driver_elo_ratings(spark, sf001).collect()}
    drivers = {r.driverId for r in t.results.select("driverId").distinct().collect()}
    assert set(got) == drivers
    assert abs(sum(r.rating for r in got.values()) - 1500.0 * len(drivers)) < 1e-6
    dates = {r.raceId: r.date for r in t.races.select("raceId", "date").collect()}
    races = {}
    for r in t.results.select("raceId", "driverId", lenient_int("position").alias("pos")).collect():
        races.setdefault(r.raceId, []).append((r.driverId, r.pos))
    rating = {d: 1500.0 for d in drivers}
    rated = {d: 0 for d in drivers}
    for race in sorted(races, key=lambda k: (dates.get(k) or "9999", k)):
        cls = [(d, p) for d, p in races[race] if p is not None]
        if len(cls) < 2:
            continue
        change = {}
        for d, p in cls:
            s = 0.0
            for e, q in cls:
                if e == d:
                    continue
                expected = 1 / (1 + 10 ** ((rating[e] - rating[d]) / 400))
                s += (1.0 if p < q else 0.5 if p == q else 0.0) - expected
            change[d] = 32 / (len(cls) - 1) * s
        for d, c in change.items():
            rating[d] += c
            rated[d] += 1
    for d in drivers:
        assert abs(got[d].rating - rating[d]) < 1e-6 and got[d].ratedRaces == rated[d]
