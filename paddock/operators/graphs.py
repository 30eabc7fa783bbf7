"""Graph algorithms on DataFrames: connected components and PageRank.

Both iterate joins and aggregations over vertex and edge tables; every round is a distributed
DataFrame plan. The driver only decides when to stop (one small count per round) and cuts the
lineage with a reliable checkpoint into the shared checkpoint folder, so a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.skew import HOT_KEYS, lookup
from paddock.session import cut_lineage

#: Rows of one key that a task can hold with ease.
HOT_ROWS = 50_000


def _partitions(spark) -> int:
    """Partitions of the iterated vertex and edge tables: the session's own number."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def star_edges(members: DataFrame, group_cols: list[str], node: str) -> DataFrame:
    """Links every member of a group to the group's smallest member: ``src, dst``.

    Connectivity equals that of linking all pairs in the group, with one edge per member instead
    of one per pair.
    """
    hub = members.groupBy(*group_cols).agg(F.min(node).alias("_hub"))
    return members.join(hub, group_cols).select(F.col(node).alias("src"), F.col("_hub").alias("dst")).where(
        F.col("src") != F.col("dst")).distinct()


def _hot(rows: DataFrame, key: str) -> list[int]:
    """Keys with over ``HOT_ROWS`` rows and over a share of 1 / ``HOT_KEYS``, so fewer than ``HOT_KEYS``."""
    total = rows.count()
    if total <= HOT_ROWS:
        return []
    return [r[0] for r in rows.groupBy(key).count().where(F.col("count") > max(HOT_ROWS, total / HOT_KEYS)).collect()]


def connected_components(vertices: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """Labels each vertex (``vertices.id``) with the smallest vertex id of its component: ``<node>, component``.

    Min-label propagation with pointer jumping: each round a vertex takes the label of its label, then the smallest label
    among itself and its neighbours. Rounds repeat until no label changes; the number of rounds grows with the logarithm
    of the component diameter in practice.

    A hub with many of the edges, or a label that many of the vertices have, fills no task: labels of hubs go to their edges by
    broadcast, and so do those of frequent labels. A key needs over ``HOT_ROWS`` rows and a thousandth of all to count as such.
    """
    undirected = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    undirected = cut_lineage(undirected.where(F.col("src") != F.col("dst")).distinct())
    parts = _partitions(vertices.sparkSession)
    hubs = _hot(undirected, "src")
    of_hubs = undirected.where(F.col("src").isin(hubs)) if hubs else None
    # Other edges are hashed by source and labels by vertex into the same partitions, so that joining them needs no exchange.
    others = cut_lineage((undirected.where(~F.col("src").isin(hubs)) if hubs else undirected).repartition(parts, "src"))
    labels = cut_lineage(vertices.select("id").distinct().withColumn("label", F.col("id")).repartition(parts, "id"))
    many = labels.count() > HOT_ROWS
    while True:
        reach = others.join(labels, F.col("src") == F.col("id")).select("dst", "label")
        if hubs:
            at_hubs = F.broadcast(labels.where(F.col("id").isin(hubs)))
            reach = reach.union(of_hubs.join(at_hubs, F.col("src") == F.col("id")).select("dst", "label"))
        reach = reach.groupBy("dst").agg(F.min("label").alias("nbr"))
        near = labels.join(reach, F.col("id") == F.col("dst"), "left").select(
            "id", F.col("label").alias("old"), F.least("label", "nbr").alias("label"))
        # Most vertices of a star have one label from here on.
        near = cut_lineage(near) if many else near
        next_labels = near.select(F.col("id").alias("label"), F.col("label").alias("next"))
        hot = _hot(near, "label") if many else []
        if hot:
            hop = lookup(near, next_labels, ["label"], next_labels.where(F.col("label").isin(hot)))
        else:
            hop = near.join(next_labels, "label", "left")
        new = hop.select("id", F.least("label", "next").alias("label"), "old")
        new = cut_lineage(new.withColumn("changed", F.col("label") != F.col("old")).drop("old").repartition(parts, "id"))
        labels = new.drop("changed")
        if new.where(F.col("changed")).limit(1).count() == 0:
            break
    return labels.select(F.col("id").alias(node), F.col("label").alias("component"))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             rounds_per_check: int = 10) -> DataFrame:
    """Stationary distribution of the random walk: follow an out-edge with probability ``damping``
    (in proportion to edge weights), otherwise jump to a uniformly chosen vertex; a vertex without
    out-edges always jumps. ``vertices(id)``, ``edges(src, dst, weight)``; returns ``id, score``.

    When dangling vertices jump with the same uniform distribution as the teleport, the stationary
    vector is the solution of ``x = (1 - d)/n + d * P^T x`` scaled to sum 1. That linear iteration needs
    no global aggregate per round (only one at the end), so a round is a join and a grouped sum, and
    ``rounds_per_check`` rounds run as one plan before each checkpoint. Iteration stops when the L1
    change over a check interval falls below ``tol``; the contraction factor is ``d``.
    """
    # Vertices hashed by id and edges by source into the same partitions: the join of the ranks
    # with the edges and the join of the new contributions with the vertices need no exchange, so a
    # round shuffles only the contributions, by destination.
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    trans = cut_lineage(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")))
    parts = _partitions(vertices.sparkSession)
    trans = cut_lineage(trans.repartition(parts, "src"))
    v = cut_lineage(vertices.select("id").distinct().repartition(parts, "id"))
    n = float(v.count())
    if n == 0:
        return v.withColumn("score", F.lit(None).cast("double"))
    teleport = F.lit((1.0 - damping) / n)
    x = cut_lineage(v.withColumn("x", teleport))
    while True:
        prev = x
        for _ in range(rounds_per_check):
            flow = trans.join(x, trans.src == x.id).groupBy("dst").agg(F.sum(F.col("p") * F.col("x")).alias("inflow"))
            x = v.join(flow, v.id == flow.dst, "left").select(
                "id", (teleport + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("x"))
        x = cut_lineage(x)
        delta = x.alias("a").join(prev.alias("b"), "id").agg(F.sum(F.abs(F.col("a.x") - F.col("b.x")))).first()[0]
        if delta is None or delta < tol:
            break
    total = x.agg(F.sum("x")).scalar()
    return x.select("id", (F.col("x") / total).alias("score"))
