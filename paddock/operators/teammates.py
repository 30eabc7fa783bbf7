"""Teammate graphs: who shared a team in a season, and who beat whom inside a team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.numeric import lenient_int
from paddock.operators.graphs import connected_components, pagerank, star_edges
from paddock.operators.seasons import with_season
from paddock.session import cut_lineage


def teammate_components(results: DataFrame, races: DataFrame) -> DataFrame:
    """Connected components of the teammate graph (same constructor, same season).

    Columns: ``driverId, componentId`` (smallest driverId of the component), ``componentSize``.
    Teams are linked as stars around their smallest driver, never as all pairs.
    """
    members = with_season(results.select("raceId", "driverId", "constructorId"), races).select(
        "year", "constructorId", "driverId").distinct()
    drivers = members.select(F.col("driverId").alias("id")).distinct()
    comp = connected_components(drivers, star_edges(members, ["year", "constructorId"], "driverId"), "driverId")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("componentSize"))
    return comp.join(sizes, "component").select("driverId", F.col("component").alias("componentId"), "componentSize")


def teammate_defeats(results: DataFrame) -> DataFrame:
    """Edges ``src -> dst`` with ``weight``: how often ``src`` finished behind teammate ``dst``.

    Pairs are formed only inside one (race, constructor), which holds the few cars a team enters.
    """
    r = results.select("raceId", "constructorId", "driverId", lenient_int("position").alias("pos")).where(
        F.col("pos").isNotNull())
    a, b = r.alias("a"), r.alias("b")
    pairs = a.join(b, (F.col("a.raceId") == F.col("b.raceId")) & (F.col("a.constructorId") == F.col("b.constructorId"))
                   & (F.col("a.pos") > F.col("b.pos")))
    return pairs.groupBy(F.col("a.driverId").alias("src"), F.col("b.driverId").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))


def teammate_pagerank(results: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank over teammate defeats (loser points to winner): ``driverId, score, wins, losses``."""
    edges = cut_lineage(teammate_defeats(results))
    vertices = results.select(F.col("driverId").alias("id")).distinct()
    scores = pagerank(vertices, edges, damping)
    wins = edges.groupBy(F.col("dst").alias("id")).agg(F.sum("weight").alias("wins"))
    losses = edges.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("losses"))
    return scores.join(wins, "id", "left").join(losses, "id", "left").select(
        F.col("id").alias("driverId"), "score",
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        F.coalesce("losses", F.lit(0)).cast("long").alias("losses"))
