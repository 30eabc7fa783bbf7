"""Declared schemas of the racing catalog and the complaint log.

Ids are 64-bit. Text fields of the racing tables keep the ``\\N`` missing marker as read; numeric
text columns are typed by the ingest job, not here, because ``results.fastestLapTime`` must keep
``\\N``, NULL and malformed text apart.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType


def _schema(spec: str) -> StructType:
    types = {"long": LongType(), "int": IntegerType(), "double": DoubleType(), "string": StringType()}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


RACING_SCHEMAS: dict[str, StructType] = {
    "races": _schema("raceId long, year int, round int, circuitId long, name string, date string, time string"),
    "results": _schema(
        "resultId long, raceId long, driverId long, constructorId long, number string, grid int, "
        "position string, positionText string, positionOrder int, points double, laps int, time string, "
        "milliseconds string, fastestLap string, rank string, fastestLapTime string, "
        "fastestLapSpeed string, statusId long"
    ),
    "lap_times": _schema(
        "raceId long, driverId long, lap int, position int, time string, milliseconds long"
    ),
    "pit_stops": _schema(
        "raceId long, driverId long, stop int, lap int, time string, duration string, milliseconds long"
    ),
    "drivers": _schema(
        "driverId long, driverRef string, number string, code string, forename string, surname string, "
        "dob string, nationality string"
    ),
    "constructors": _schema("constructorId long, constructorRef string, name string, nationality string"),
    "driver_standings": _schema(
        "driverStandingsId long, raceId long, driverId long, points double, position int, "
        "positionText string, wins int"
    ),
    "constructor_standings": _schema(
        "constructorStandingsId long, raceId long, constructorId long, points double, position int, "
        "positionText string, wins int"
    ),
    "finish_status": _schema("statusId long, status string"),
}

RACING_TABLES: tuple[str, ...] = tuple(RACING_SCHEMAS)

# The complaint log is all text, as published.
COMPLAINT_COLUMNS = (
    "cmplnt_num cmplnt_fr_dt cmplnt_fr_tm cmplnt_to_dt cmplnt_to_tm rpt_dt addr_pct_cd ky_cd ofns_desc "
    "law_cat_cd boro_nm loc_of_occur_desc prem_typ_desc latitude longitude"
).split()
COMPLAINT_SCHEMA = StructType([StructField(c, StringType(), True) for c in COMPLAINT_COLUMNS])

# Tables that complement the racing catalog and are not part of its conversions.
EXTRA_SCHEMAS: dict[str, StructType] = {
    "qualifying": _schema("qualifyId long, raceId long, driverId long, constructorId long, number string, position int, "
                          "q1 string, q2 string, q3 string"),
    "tyres": _schema("raceId long, driverId long, stint int, compound string"),
    "circuits": _schema("circuitId long, circuitRef string, name string, location string, country string"),
}

ALL_SCHEMAS: dict[str, StructType] = {**RACING_SCHEMAS, **EXTRA_SCHEMAS, "complaints": COMPLAINT_SCHEMA}

# Numeric columns stored as text in the racing files, and the type each one is cast to on ingest.
NUMERIC_TEXT_COLUMNS: dict[str, dict[str, str]] = {
    "results": {
        "position": "int",
        "number": "int",
        "milliseconds": "long",
        "fastestLap": "int",
        "rank": "int",
        "fastestLapSpeed": "double",
    },
    "drivers": {"number": "int"},
}

# Date columns (yyyy-MM-dd text) typed on ingest.
DATE_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {"races": ("date",), "drivers": ("dob",)}

# Text kept exactly as read on ingest: \N, NULL and malformed values must stay distinct.
RAW_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {"results": ("fastestLapTime",)}
