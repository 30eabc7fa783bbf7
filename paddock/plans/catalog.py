"""Catalog jobs: typed ingest, layout conversion, the bridge-table export, the denormalised results
table, and SQL access to the duration functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StructField, StructType

from paddock.functions.numeric import lenient_double, lenient_int, lenient_long
from paddock.functions.sql import register_sql_functions
from paddock.functions.text import MISSING_MARKER
from paddock.operators.cohorts import driver_team_seasons
from paddock.operators.summaries import enriched_results
from paddock.session import fresh_dir, job_dir
from paddock.sources.schemas import (
    DATE_TEXT_COLUMNS,
    NUMERIC_TEXT_COLUMNS,
    RACING_SCHEMAS,
    RACING_TABLES,
    RAW_TEXT_COLUMNS,
)
from paddock.sources.tables import TableFolder
from paddock.sources.writers import convert_catalog, write_csv, write_parquet

_LENIENT = {"int": lenient_int, "long": lenient_long, "double": lenient_double}
_TYPES = {"int": IntegerType(), "long": LongType(), "double": DoubleType()}


def typed_schema(name: str) -> StructType:
    """The schema a racing table has after ingest: numeric text and dates typed."""
    numeric = NUMERIC_TEXT_COLUMNS.get(name, {})
    dates = DATE_TEXT_COLUMNS.get(name, ())
    fields = []
    for f in RACING_SCHEMAS[name].fields:
        if f.name in numeric:
            fields.append(StructField(f.name, _TYPES[numeric[f.name]], True))
        elif f.name in dates:
            fields.append(StructField(f.name, DateType(), True))
        else:
            fields.append(f)
    return StructType(fields)


def type_racing_table(name: str, df: DataFrame) -> DataFrame:
    """Missing markers to NULL, numeric text cast leniently, dates typed; ``fastestLapTime`` kept raw."""
    numeric = NUMERIC_TEXT_COLUMNS.get(name, {})
    dates = DATE_TEXT_COLUMNS.get(name, ())
    raw = RAW_TEXT_COLUMNS.get(name, ())
    schema = RACING_SCHEMAS[name]
    text = [f.name for f in schema.fields if f.dataType.simpleString() == "string" and f.name not in raw]
    cleaned = df.select(*[f.name for f in schema.fields])
    if text:
        cleaned = cleaned.na.replace(MISSING_MARKER, None, subset=text)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in numeric:
            c = _LENIENT[numeric[f.name]](c)
        elif f.name in dates:
            c = F.try_to_date(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return cleaned.select(*cols)


def ingest_tables(spark: SparkSession, tables: dict[str, DataFrame], dst: str) -> DataFrame:
    """Types and writes each table to ``dst/<name>`` (overwriting); reports rows read and written."""
    reports = []
    for name, df in tables.items():
        path = f"{dst.rstrip('/')}/{name}"
        write_parquet(type_racing_table(name, df), path)
        read = df.agg(F.count(F.lit(1)).alias("rows_read"))
        written = spark.read.schema(typed_schema(name)).parquet(path).agg(F.count(F.lit(1)).alias("rows_written"))
        reports.append(
            read.select(F.lit(name).alias("table_name"), "rows_read", written.scalar().alias("rows_written"))
        )
    return reduce(DataFrame.unionByName, reports)


def ingest_racing_catalog(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed copies of the nine racing tables under ``output`` (default: the job folder)."""
    t = TableFolder(spark, data_dir)
    out = output or job_dir(spark, "ingest_racing_catalog", data_dir)
    return ingest_tables(spark, {name: t.table(name) for name in RACING_TABLES}, out)


# Storage layout: the partition column per table, None for flat files.
DEFAULT_LAYOUT: dict[str, str | None] = {name: None for name in RACING_TABLES} | {"lap_times": "driverId"}


def convert_catalog_layouts(spark: SparkSession, data_dir: str, output: str | None = None,
                            layout: dict[str, str | None] | None = None) -> DataFrame:
    """Every racing table converted to Parquet by ``layout``; a rerun replaces the previous output."""
    t = TableFolder(spark, data_dir)
    out = output or job_dir(spark, "convert_catalog_layouts", data_dir)
    tables = {name: t.table(name) for name in RACING_TABLES}
    return convert_catalog(spark, tables, out, layout or DEFAULT_LAYOUT, RACING_SCHEMAS)


BRIDGE_SCHEMA = StructType([
    StructField("year", IntegerType(), True),
    StructField("driverId", LongType(), True),
    StructField("constructorId", LongType(), True),
])


def build_driver_team_seasons(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The season-driver-constructor bridge exported as one CSV file with a header.

    The export refuses to overwrite: without ``output`` each run gets a new folder.
    """
    t = TableFolder(spark, data_dir)
    out = output or fresh_dir(spark, "build_driver_team_seasons")
    write_csv(driver_team_seasons(t.results, t.races), out)
    return spark.read.schema(BRIDGE_SCHEMA).option("header", True).csv(out)


def enriched_results_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Denormalised results stored as Parquet partitioned by season (overwriting), read back."""
    t = TableFolder(spark, data_dir)
    out = output or job_dir(spark, "enriched_results_table", data_dir)
    table = enriched_results(t.results, t.races, t.drivers, t.constructors, t.finish_status)
    write_parquet(table, out, partition_by="year")
    return spark.read.schema(table.schema).parquet(out).select(*table.columns)


def sql_duration_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the SQL functions and uses them from SQL over the tables.

    Per results row: the parsed fastest lap (``\\N`` scoring 3 minutes), the best recorded lap of
    that driver in that race and its text form, whether the two agree, and the mean of grid,
    finishing order and fastest-lap rank as a score.
    """
    register_sql_functions(spark)
    t = TableFolder(spark, data_dir)
    return spark.sql(
        """
        WITH best AS (
            SELECT raceId, driverId, min(milliseconds) AS bestLapMs
            FROM {laps} GROUP BY raceId, driverId
        )
        SELECT r.resultId, r.raceId, r.driverId, r.fastestLapTime,
               lap_ms(r.fastestLapTime, 180000) AS fastestLapMs,
               b.bestLapMs,
               lap_text(b.bestLapMs) AS bestLap,
               lap_ms(r.fastestLapTime, NULL) = b.bestLapMs AS agrees,
               mean_score(r.grid, r.positionOrder, try_cast(r.rank AS DOUBLE)) AS score
        FROM {results} r LEFT JOIN best b ON r.raceId = b.raceId AND r.driverId = b.driverId
        """,
        laps=t.lap_times,
        results=t.results,
    )
