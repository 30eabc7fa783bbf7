"""Readers: a folder of tables, CSV with a header, flat and directory-partitioned Parquet."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.sources.schemas import ALL_SCHEMAS


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Flat Parquet, schema from the files."""
    return spark.read.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Directory-partitioned Parquet read under a declared schema.

    Passing the schema keeps the partition column's declared type instead of the one Spark would
    infer from directory names, and lets filters on it prune directories.
    """
    return spark.read.schema(schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",") -> DataFrame:
    """Comma-separated text with a header, matched to ``schema`` by column name, never by position.

    Every field is read as text, so a ``\\N`` marker or junk cannot fail the scan; each declared
    column is then cast with ``try_cast`` (junk becomes NULL). Columns absent from the schema are
    kept as text.
    """
    raw = spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
    if schema is None:
        return raw
    lookup = {c.lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        src = lookup.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.dataType.simpleString() == "string":
            cols.append(F.col(f"`{src}`").alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class TableFolder:
    """A folder of tables, each read lazily and on demand.

    A table ``name`` may be stored as ``<name>.parquet`` (a file or a folder), as a folder
    ``<name>`` of Parquet files (flat or directory-partitioned, as written by the catalog
    conversion), or as comma-separated text ``<name>.csv`` with a header; the first that exists
    is used, so the same job runs on every layout.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Table ``name``; declared tables are read under their declared schema, matched by column name.

        Passing the schema skips schema inference (no footer reads while the plan is built) and lets
        the scan read only the projected columns of each file. Each table is one relation per folder
        object, so repeated uses in one plan are recognised as the same scan.
        """
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def _read(self, name: str) -> DataFrame:
        schema = ALL_SCHEMAS.get(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        parquet = self.location(name)
        if _exists(self.spark, parquet):
            return reader.parquet(parquet)
        folder = f"{self.path}/{name}"
        if _exists(self.spark, folder):
            df = reader.parquet(folder)
            return df.select(*schema.fieldNames()) if schema is not None else df
        csv = f"{self.path}/{name}.csv"
        if _exists(self.spark, csv):
            return read_csv(self.spark, csv, schema)
        raise FileNotFoundError(f"no table {name!r} under {self.path} (.parquet, folder or .csv)")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(ALL_SCHEMAS)
