"""Exact top-k by inner product: a ball tree per shard, searched by branch and bound.

1. A bounded number of the vectors serve as pivots. Every vector joins the cell of its nearest pivot, and large cells are split
   into shards of bounded size. Each shard's ball tree is built once and stored.
2. A node of a tree knows the centre and radius of its vectors, which bound the inner product of a query with all of them; so do
   a pivot and the radius of its cell. A query first searches one shard of its most promising cell.
3. With the k-th score found there it goes on to the cells whose bound reaches that score and to no others. Within a shard it
   visits leaves in order of their bounds and stops where they fall below its k-th score so far.

Queries stream past the tree of a shard, so their number does not matter for memory, and vectors are shuffled once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.near_duplicates import stored

SHARD_VECTORS, LEAF_VECTORS = 20_000, 256
#: Cells at most; their pivots and radii travel with the tasks. Pivots are chosen among so many vectors per cell.
CELLS, CHOICE = 1024, 8
#: Vectors whose bounds are held at a time.
BLOCK_QUERIES = 512
LOWEST = -(2**62)


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, v``: each component as ``floor(scale * x)``, one row per id (the smallest vector of a repeated id).

    NULL ids, NULL vectors and vectors with NULL or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).groupBy("vec_id").agg(F.min(whole).alias("v"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of integers; shorter vectors are filled up with zeros."""
    rows = [x.values.to_numpy() for x in column]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, x in enumerate(rows):
        out[i, : len(x)] = x
    return out


class BallTree:
    """Vectors in leaf order with the balls around them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        # Of equal vectors only the smallest ids can be among the best k, with one to spare for a query's own.
        order = np.lexsort((ids, *vectors.T)) if vectors.shape[1] else np.argsort(ids)
        ids, vectors = ids[order], vectors[order]
        new = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)])
        place = np.arange(len(ids)) - np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
        self.ids, self.vectors = ids[place <= k], vectors[place <= k]
        # Products are exact in floating point below 2**53, and computed in integers beyond.
        peak = float(np.abs(self.vectors.astype(float)).max(initial=0))
        self.exact = peak * peak * max(1, vectors.shape[1]) < 2**52
        self.spans, self.children = [(0, len(self.ids))], [0]
        order, at = np.arange(len(self.ids)), 0
        floats = self.vectors.astype(float)
        while at < len(self.spans):
            a, b = self.spans[at]
            if b - a > LEAF_VECTORS:
                part = floats[order[a:b]]
                far = part[((part - part[0]) ** 2).sum(axis=1).argmax()]
                other = part[((part - far) ** 2).sum(axis=1).argmax()]
                half = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(part @ (far - other), half)]
                self.children[at] = len(self.spans)
                self.spans += [(a, a + half), (a + half, b)]
                self.children += [0, 0]
            at += 1
        for at, (a, b) in enumerate(self.spans):
            if not self.children[at]:  # in a leaf, the first of equal scores is to have the smallest id
                order[a:b] = order[a:b][np.argsort(self.ids[order[a:b]])]
        self.ids, self.vectors, floats = self.ids[order], self.vectors[order], floats[order]
        self.centres = np.array([floats[a:b].mean(axis=0) for a, b in self.spans])
        self.radii = np.array([np.sqrt(((floats[a:b] - c) ** 2).sum(axis=1).max()) for (a, b), c in zip(self.spans, self.centres)])
        self.children = np.array(self.children)
        self.search_vectors = floats if self.exact else self.vectors
        del self.vectors

    def bounds(self, queries: np.ndarray, q: np.ndarray, node: np.ndarray) -> np.ndarray:
        """No vector below ``node`` has a larger product with its query."""
        lengths = np.sqrt((queries * queries).sum(axis=1))[q]
        reach = lengths * self.radii[node]
        slack = 1e-9 * (reach + lengths * np.sqrt((self.centres[node] ** 2).sum(axis=1))) + 1e-6
        return (queries[q] * self.centres[node]).sum(axis=1) + reach + slack

    def _leaf_best(self, queries: np.ndarray, own: np.ndarray, leaf: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` scores of a leaf per query, in order, and their ids."""
        a, b = self.spans[leaf]
        scores = (queries.astype(self.search_vectors.dtype) @ self.search_vectors[a:b].T).astype(np.int64)
        scores[own[:, None] == self.ids[None, a:b]] = LOWEST
        every, best, ids = np.arange(len(own)), np.full((len(own), k), LOWEST), np.full((len(own), k), 2**62)
        for i in range(min(k, b - a)):
            top = scores.argmax(axis=1)
            best[:, i] = scores[every, top]
            ids[:, i] = np.where(best[:, i] > LOWEST, self.ids[a + top], 2**62)
            scores[every, top] = LOWEST
        return best, ids

    def search(self, own: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's best k (``LOWEST`` where there are fewer) that reach its ``floor``."""
        best, found = np.full((len(own), k), LOWEST), np.full((len(own), k), 2**62)
        floor, floats, every = floor.copy(), queries.astype(float), np.arange(len(own))
        node = np.zeros(len(own), np.int64)
        while (inner := self.children[node] > 0).any():  # one leaf per query, for a first k-th score
            q, left = every[inner], self.children[node[inner]]
            node[inner] = left + (self.bounds(floats, q, left + 1) > self.bounds(floats, q, left))
        for leaf in np.unique(node):
            q = every[node == leaf]
            floor[q] = np.maximum(floor[q], self._leaf_best(queries[q], own[q], leaf, k)[0][:, -1])
        q, node = every, np.zeros(len(own), np.int64)
        bound = self.bounds(floats, q, node)
        while (inner := self.children[node] > 0).any():  # only nodes that can still matter are opened
            opened = np.concatenate([self.children[node[inner]], self.children[node[inner]] + 1])
            q, node = np.concatenate([q[~inner], q[inner], q[inner]]), np.concatenate([node[~inner], opened])
            bound = self.bounds(floats, q, node)
            open_ = bound >= floor[q]
            q, node, bound = q[open_], node[open_], bound[open_]
        order = np.lexsort((-bound, q))
        q, node, bound = q[order], node[order], bound[order]
        turn = np.arange(len(q)) - np.searchsorted(q, q)
        for t in range(int(turn.max(initial=-1)) + 1):  # every query's t-th best leaf
            now = np.flatnonzero((turn == t) & (bound >= floor[q]))
            if not len(now):
                break
            now = now[np.argsort(node[now], kind="stable")]
            for part in np.split(now, np.flatnonzero(np.diff(node[now])) + 1):
                who = q[part]
                scores, ids = self._leaf_best(queries[who], own[who], node[part[0]], k)
                scores, ids = np.hstack([best[who], scores]), np.hstack([found[who], ids])
                top = np.lexsort((ids, -scores), axis=1)[:, :k]
                best[who], found[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)
                floor[who] = np.maximum(floor[who], best[who, -1])
        return found, best


class Cells:
    """Pivots with the radii of their cells, which bound products as a tree's nodes do; an empty cell's radius is negative."""

    def __init__(self, pivots: np.ndarray, radii: np.ndarray) -> None:
        self.pivots, self.radii = pivots.astype(float), radii

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest pivot and how far it is, with some room for rounding."""
        vectors, pivots = _as_wide(vectors.astype(float), self.pivots)
        squares = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(axis=1)
        nearest = squares.argmin(axis=1)
        return nearest, np.sqrt(((vectors - pivots[nearest]) ** 2).sum(axis=1)) * (1 + 1e-9)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No vector of a cell has a larger product with the query; one row per query, one column per cell."""
        queries, pivots = _as_wide(queries.astype(float), self.pivots)
        lengths = np.sqrt((queries**2).sum(axis=1))[:, None]
        reach = lengths * self.radii
        bounds = queries @ pivots.T + reach + 1e-9 * (reach + lengths * np.sqrt((pivots**2).sum(axis=1))) + 1e-6
        return np.where(self.radii < 0, -np.inf, bounds)


def _as_wide(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both with as many columns as the wider one, filled up with zeros."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def _spread(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different vectors, each as far as possible from those before it."""
    chosen, floats = [0] if len(vectors) else [], vectors.astype(float)
    far = ((floats - floats[:1]) ** 2).sum(axis=1)
    while len(chosen) < n and far.max(initial=0) > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((floats - floats[chosen[-1]]) ** 2).sum(axis=1))
    return vectors[chosen]


def _search(trees: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of the best k per query and shard; ``queries(shard, query_id, wanted, floor)``."""
    names = ["query_id", "vec_id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            trees_at = np.flatnonzero(batch.column("tree").is_valid().to_numpy(False)).tolist()
            for at, end in zip([-1, *trees_at], [*trees_at, batch.num_rows]):
                if at >= 0:
                    tree = pickle.loads(batch.column("tree")[at].as_py())
                for a in range(at + 1, end, BLOCK_QUERIES):
                    part = batch.slice(a, min(BLOCK_QUERIES, end - a))
                    own, floor = (part.column(c).to_numpy() for c in ("query_id", "floor"))
                    width = tree.search_vectors.shape[1]  # further components of a query meet none of the shard's
                    wanted = _as_wide(_matrix(part.column("wanted")), np.zeros((0, width)))[0][:, :width].astype(np.int64)
                    found, scores = tree.search(own, wanted, floor, k)
                    real = scores > LOWEST
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.repeat(own, real.sum(axis=1)), found[real], scores[real])], names)

    rows = trees.select("shard", "tree").unionByName(queries, allowMissingColumns=True)
    return rows.repartition("shard").sortWithinPartitions("shard", F.asc_nulls_first("query_id")).mapInArrow(
        run, "query_id long, vec_id long, score long")


def _build(shard: pa.Table, k: int) -> pa.Table:
    tree = BallTree(shard.column("vec_id").to_numpy(), _matrix(shard.column("v")), k)
    return pa.table({"shard": shard.column("shard")[:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})


def top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` best other vectors for each row of ``vectors(vec_id, v)`` that fulfils ``is_query``.

    Returns ``query_id, rank, vec_id, score``: ranks from 1, ties to the smaller ``vec_id``, all vectors if there are
    fewer than ``k``. Vectors of different lengths are compared over the components that both have.
    """
    rows = stored(vectors, "vector_search")
    wanted = min(CELLS, max(1, -(-rows.count() // SHARD_VECTORS)))
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CHOICE * wanted).select("v").toArrow()  # at most CHOICE * CELLS vectors
    pivots = _spread(_matrix(drawn.column("v")), wanted)
    cells = Cells(pivots, np.zeros(len(pivots)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK_QUERIES):
                part = batch.slice(a, BLOCK_QUERIES)
                nearest, far = cells.distances(_matrix(part.column("v")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(nearest, pa.int32()), pa.array(far)], ["vec_id", "v", "cell", "far"])

    placed = stored(rows.select("vec_id", "v").mapInArrow(place, "vec_id long, v array<long>, cell int, far double"), "vector_search")
    sizes = {r.cell: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("radius")).collect()}
    cells.radii = np.array([sizes[i].radius if i in sizes else -1.0 for i in range(len(pivots))])
    shards = [-(-sizes[i].n // SHARD_VECTORS) if i in sizes else 0 for i in range(len(pivots))]
    first = np.cumsum([0, *shards]).tolist()  # number of each cell's first shard
    of_cell = lambda values: F.get(F.lit(values or [0]), F.col("cell"))
    dealt = (of_cell(first[:-1]) + F.pmod(F.xxhash64("vec_id"), of_cell(shards))).cast("int").alias("shard")
    trees = stored(placed.select(dealt, "vec_id", "v").groupBy("shard").applyInArrow(lambda shard: _build(shard, k), "shard int, tree binary"),
                   "vector_search")

    def send(batches: Iterator[pa.RecordBatch], onward: bool) -> Iterator[pa.RecordBatch]:
        """Queries with the shards they go to: one of the best cell, or ``onward`` all others that can still matter."""
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK_QUERIES):
                part = batch.slice(a, BLOCK_QUERIES)
                bounds, ids = cells.bounds(_matrix(part.column("wanted"))), part.column("query_id").to_numpy()
                best = bounds.argmax(axis=1)
                home = np.array(first)[best] + ids % np.array(shards)[best]
                query, shard = np.arange(len(ids)), home
                if onward:
                    query, cell = np.nonzero(bounds >= part.column("floor").to_numpy()[:, None])
                    many = np.array(shards)[cell]
                    shard = np.repeat(np.array(first)[cell] - np.cumsum(many) + many, many) + np.arange(many.sum())
                    query = np.repeat(query, many)
                    query, shard = query[shard != home[query]], shard[shard != home[query]]
                sent = part.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *sent.columns], ["shard", "query_id", "wanted", "floor"])

    schema = "shard int, query_id long, wanted array<long>, floor long"
    asked = rows.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("v").alias("wanted"))
    begun = asked.withColumn("floor", F.lit(LOWEST)).mapInArrow(lambda batches: send(batches, False), schema)
    found = stored(_search(trees, begun, k), "vector_search")
    if first[-1] > 1:
        reached = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        others = asked.join(reached, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(LOWEST)))
        found = found.union(_search(trees, others.mapInArrow(lambda batches: send(batches, True), schema), k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
