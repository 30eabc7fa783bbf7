"""Declared schemas, table readers and writers, format conversion and keyed tables."""

from paddock.sources.schemas import COMPLAINT_SCHEMA, RACING_SCHEMAS, RACING_TABLES
from paddock.sources.tables import TableFolder, read_csv, read_parquet, read_partitioned
from paddock.sources.writers import (
    convert_catalog,
    csv_to_parquet,
    csv_to_partitioned,
    key_cardinality,
    write_csv,
    write_parquet,
)

__all__ = [
    "COMPLAINT_SCHEMA",
    "RACING_SCHEMAS",
    "RACING_TABLES",
    "TableFolder",
    "read_csv",
    "read_parquet",
    "read_partitioned",
    "convert_catalog",
    "csv_to_parquet",
    "csv_to_partitioned",
    "key_cardinality",
    "write_csv",
    "write_parquet",
]
