"""Writers and format conversion: Parquet (flat or partitioned), single-file CSV, catalog conversion."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.sources.tables import read_csv


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Stores ``df`` as Parquet at ``path``, replacing what was there.

    With ``partition_by`` the rows are first rebalanced on that column: each directory then gets
    few files, and AQE splits a value that holds a large share of the rows instead of sending it
    to one task.
    """
    writer_df = df.hint("rebalance", partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Exports ``df`` as one CSV part file with a header; fails if ``path`` already exists.

    The single file is made by a final one-partition shuffle, so everything before it still runs in
    parallel. Meant for small results (a bridge table, a report), not for fact tables.
    """
    df.repartition(1).write.mode("errorifexists").option("header", header).csv(path)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: StructType | None = None) -> DataFrame:
    """Converts one CSV table to flat Parquet, overwriting; returns the written table."""
    write_parquet(read_csv(spark, src, schema), dst)
    return spark.read.parquet(dst)


def csv_to_partitioned(
    spark: SparkSession, src: str, dst: str, by: str, schema: StructType | None = None
) -> DataFrame:
    """Converts one CSV table to Parquet partitioned by ``by``, overwriting; returns the written table."""
    write_parquet(read_csv(spark, src, schema), dst, partition_by=by)
    return spark.read.schema(schema).parquet(dst) if schema is not None else spark.read.parquet(dst)


def key_cardinality(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values of each candidate column (NULL counts as one value) and the row count.

    One scan and one aggregation for all columns; text compares exactly.
    Columns: ``column_name, distinct_values, rows``.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        with_null = F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("long")), F.lit(0))
        aggs.append(with_null.alias(f"d_{c}"))
    wide = df.agg(*aggs)
    stacked = [
        wide.select(F.lit(c).alias("column_name"), F.col(f"d_{c}").alias("distinct_values"), "rows")
        for c in cols
    ]
    return reduce(DataFrame.unionByName, stacked)


def convert_catalog(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    dst: str,
    layout: Mapping[str, str | None],
    schemas: Mapping[str, StructType],
) -> DataFrame:
    """Writes every table to ``dst/<name>`` as Parquet, flat or partitioned by ``layout[name]``.

    Each write overwrites the previous run. The returned report reads the written files back, so
    its counts check the round trip: ``table_name, partition_column, rows_written, partitions``
    (partitions counts distinct partition values, NULL included; 1 when flat).
    """
    reports = []
    for name, df in tables.items():
        by = layout.get(name)
        path = f"{dst.rstrip('/')}/{name}"
        write_parquet(df, path, partition_by=by)
        back = spark.read.schema(schemas[name]).parquet(path) if name in schemas else spark.read.parquet(path)
        if by:
            parts = F.count_distinct(F.col(by)) + F.coalesce(F.max(F.col(by).isNull().cast("long")), F.lit(0))
        else:
            parts = F.lit(1).cast("long")
        reports.append(
            back.agg(
                F.lit(name).alias("table_name"),
                F.lit(by).cast("string").alias("partition_column"),
                F.count(F.lit(1)).alias("rows_written"),
                parts.alias("partitions"),
            )
        )
    return reduce(DataFrame.unionByName, reports)
