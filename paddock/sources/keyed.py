"""Tables with one current row per key, kept as plain Parquet: changes are added as rows, and reading takes the newest per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest(rows: DataFrame, key: list[str], *order: Column) -> DataFrame:
    """The first row of each ``key`` in ``order``."""
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.select("*", place.alias("_place")).where("_place = 1").drop("_place")


def upsert(path: str, incoming: DataFrame, key: list[str], order: Column) -> DataFrame:
    """Merges ``incoming`` into the table under ``path`` and returns the table.

    Per key the row with the greatest ``(order, whole row)`` counts, among stored and incoming rows alike. Only rows that
    change the table are written, so merging the same rows again writes none.
    """
    spark, ranked = incoming.sparkSession, [order.desc(), *[F.desc(c) for c in incoming.columns]]
    spark.createDataFrame([], incoming.schema).write.mode("ignore").parquet(path)
    table = spark.read.schema(incoming.schema).parquet(path)
    both = table.withColumn("_incoming", F.lit(False)).union(incoming.withColumn("_incoming", F.lit(True)))
    newest(both, key, *ranked, F.asc("_incoming")).where("_incoming").drop("_incoming").write.mode("append").parquet(path)
    return newest(spark.read.schema(incoming.schema).parquet(path), key, *ranked)
