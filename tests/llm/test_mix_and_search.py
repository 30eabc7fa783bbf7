"""Source mixing by its promises and small hand-made cases; vector search against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import mixing, vector_search


def test_targets_respect_limits():
    targets = mixing.source_targets({"a": 10, None: 100, "b": 0, "c": 90})
    assert list(targets) and targets["a"] == 30 and targets["b"] == 0
    assert targets["c"] + targets[None] == pytest.approx(170) and targets[None] / targets["c"] == pytest.approx(5 / 1)


def test_flow_uses_shared_documents_where_they_are_needed():
    # The shared documents first fill a; a's own documents then push them over to b, and nothing is repeated.
    assert mixing.route({("a", "b"): 30, ("a",): 10}, {"a": 10, "b": 30}) == {("a", "b"): 30, ("a",): 10}
    assert mixing.route({("a",): 10, ("a", "b"): 30}, {"a": 0, "b": 50}) == {("a",): 0, ("a", "b"): 50}
    assert mixing.route({("a",): 10}, {"a": 500}) == {("a",): 30}


def test_mix_of_a_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows, sums = mixing.mix_sizes(docs).collect(), defaultdict(int)
    assert len(rows) == docs.count()
    assert not [r for r in rows if not 0 <= r.taken <= 3 * r.size]
    for r in rows:
        sums[r.target, r.source_size] += r.taken
    assert all(abs(taken - target) <= 2 for (target, _), taken in sums.items())
    assert sum(t for t, _ in sums) == pytest.approx(sum(r.size for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sizes(docs.repartition(7)).collect()))


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1), (1, "a b", "x", 1), (2, None, None, 2), (None, "", "y", 3), (3, "c " * 9, "y", 4)],
                                 "doc_id long, text string, source string, size int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {r.size for r in mixed.collect()} == {1, 2, 3, 4}
    assert mixing.mixed_documents(docs.limit(0)).collect() == mixing.mix_sizes(docs.limit(0)).collect() == []


def brute_force(rows, k):
    out = []
    for q, v in rows:
        if q % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return out


@pytest.mark.parametrize("case", ["clusters", "copies", "few", "huge", "zeros"])
def test_search_equals_brute_force(spark, monkeypatch, case):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 400)
    rng = np.random.default_rng(2)
    n = 3 if case == "few" else 1500
    vectors = rng.normal(size=(n, 6)) + 3 * rng.normal(size=(8, 6))[rng.integers(0, 8, n)]
    if case == "copies":
        vectors[rng.random(n) < 0.5] = vectors[0]
    if case == "zeros":
        vectors[rng.random(n) < 0.5] = 0
    if case == "huge":
        vectors *= 1e5
    rows = [(i, np.floor(256 * v).astype(int).tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = vector_search.top_k(vector_search.quantised(table), "vec_id % 50 = 0").collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows, 5))


def test_queries_skip_shards_that_cannot_matter(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 100)
    search, sent, rng = vector_search._search, [], np.random.default_rng(2)
    monkeypatch.setattr(vector_search, "_search", lambda trees, queries, k: sent.append((trees.count(), queries.count())) or search(trees, queries, k))
    vectors = 20 * np.eye(10)[rng.integers(0, 10, 2000)] + rng.normal(size=(2000, 10))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert vector_search.top_k(vector_search.quantised(table), "vec_id % 50 = 0").count() == 200
    (shards, first), (_, onward) = sent
    assert shards >= 20 and first == 40 and onward < 0.3 * 40 * (shards - 1)


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [nan, 1.0]), (2, None), (3, [None, 1.0]), (4, [inf, 1.0]), (None, [1.0, 1.0]), (5, [1.0]), (50, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    got = vector_search.top_k(vector_search.quantised(table), "vec_id % 50 = 0").collect()
    assert sorted(map(tuple, got)) == [(0, 1, 5, 65536), (0, 2, 50, 0), (50, 1, 0, 0), (50, 2, 5, 0)]
    assert vector_search.top_k(vector_search.quantised(table.limit(0)), "vec_id % 50 = 0").collect() == []
