"""Readers, writers, conversions, ingest and keyed upserts: exact round trips against the sources."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans import catalog, complaints
from paddock.sources.schemas import RACING_SCHEMAS, RACING_TABLES
from paddock.sources.tables import TableFolder, read_csv, read_partitioned
from paddock.sources.writers import csv_to_parquet, csv_to_partitioned, write_csv


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    cols = a.columns
    b = b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip(spark, sf001, scratch):
    results = TableFolder(spark, sf001).results
    path = f"{scratch}/csv/results"
    results.write.mode("overwrite").option("header", True).csv(path)
    back = read_csv(spark, path, RACING_SCHEMAS["results"])
    assert same_multiset(results, back)
    flat = csv_to_parquet(spark, path, f"{scratch}/csv/results_flat", RACING_SCHEMAS["results"])
    assert same_multiset(results, flat)
    parted = csv_to_partitioned(spark, path, f"{scratch}/csv/results_by_race", "raceId", RACING_SCHEMAS["results"])
    assert same_multiset(results, parted)
    again = read_partitioned(spark, f"{scratch}/csv/results_by_race", RACING_SCHEMAS["results"])
    assert again.where(F.col("raceId") == 1).count() == results.where(F.col("raceId") == 1).count()


def test_convert_catalog_layouts_round_trip_and_rerun(spark, odd, scratch):
    out = f"{scratch}/converted"
    for _ in range(2):
        report = {r.table_name: r for r in catalog.convert_catalog_layouts(spark, odd, out).collect()}
    t = TableFolder(spark, odd)
    for name in RACING_TABLES:
        back = spark.read.schema(RACING_SCHEMAS[name]).parquet(f"{out}/{name}")
        assert same_multiset(t.table(name), back), name
        assert report[name].rows_written == t.table(name).count()
    drivers = t.lap_times.select("driverId").distinct().count()
    assert report["lap_times"].partitions == drivers
    assert len([d for d in os.listdir(f"{out}/lap_times") if d.startswith("driverId=")]) == drivers
    assert report["races"].partition_column is None and report["races"].partitions == 1


def test_ingest_types_and_markers(spark, odd, scratch):
    out = f"{scratch}/ingested"
    report = catalog.ingest_racing_catalog(spark, odd, out).collect()
    assert all(r.rows_read == r.rows_written for r in report) and len(report) == len(RACING_TABLES)
    results = spark.read.parquet(f"{out}/results")
    assert dict(results.dtypes)["position"] == "int" and dict(results.dtypes)["fastestLapSpeed"] == "double"
    raw = TableFolder(spark, odd).results
    assert same_multiset(raw.select("resultId", "fastestLapTime"), results.select("resultId", "fastestLapTime"))
    drivers = spark.read.parquet(f"{out}/drivers")
    assert drivers.where(F.col("code") == "\\N").count() == 0
    assert dict(drivers.dtypes)["dob"] == "date"


def test_bridge_export_refuses_to_overwrite(spark, sf001, scratch):
    out = f"{scratch}/bridge"
    df = catalog.build_driver_team_seasons(spark, sf001, out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(f"{out}/{files[0]}") as fh:
        assert fh.readline().strip() == "year,driverId,constructorId"
    assert df.count() == df.distinct().count()
    with pytest.raises(Exception):
        write_csv(df, out)


def test_upsert_is_idempotent(spark, odd, scratch):
    table = f"{scratch}/upsert"
    first = complaints.complaint_upsert_merge(spark, odd, table)
    first_rows = first.collect()
    second = complaints.complaint_upsert_merge(spark, odd, table)
    assert same_multiset(spark.createDataFrame(first_rows, first.schema), second)
    assert second.count() == second.select("cmplnt_num").distinct().count()
    latest = complaints.latest_complaint_version(spark, odd).select("cmplnt_num", "rpt_dt")
    assert same_multiset(latest, second.select("cmplnt_num", "rpt_dt"))


def test_complaint_ingest_quarantine(spark, odd, scratch):
    out = f"{scratch}/ingest"
    good = complaints.complaint_ingest(spark, odd, out)
    assert good.count() == good.select("cmplnt_num").distinct().count()
    assert good.where(F.col("borough").isNull() | F.col("start_ts").isNull()).count() == 0
    assert good.where(~F.year("start_ts").between(2006, 2023)).count() == 0
    quarantine = spark.read.parquet(f"{out}/quarantine")
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"invalid_start", "start_year_out_of_range", "missing_borough"} and reasons
    assert any(d.startswith("borough=") for d in os.listdir(f"{out}/complaints"))


def test_enriched_results_partitioned_by_season(spark, odd, scratch):
    out = f"{scratch}/enriched"
    df = catalog.enriched_results_table(spark, odd, out)
    assert df.count() == TableFolder(spark, odd).results.count()
    assert any(d.startswith("year=") for d in os.listdir(out))


def test_jobs_agree_across_layouts(spark, sf001, scratch):
    """The season analyses give the same rows on Parquet files, converted folders and CSV text."""
    from paddock.plans import racing

    converted = f"{scratch}/layout_parquet"
    catalog.convert_catalog_layouts(spark, sf001, converted).collect()
    text = f"{scratch}/layout_csv"
    source = TableFolder(spark, sf001)
    for name in RACING_TABLES:
        source.table(name).write.mode("overwrite").option("header", True).csv(f"{text}/{name}.csv")
    for job in (racing.constructor_dominance, racing.driver_consistency, racing.season_driver_report,
                racing.season_excitement, racing.best_driver):
        base = job(spark, sf001)
        for folder in (converted, text):
            assert same_multiset(base, job(spark, folder)), (job.__name__, folder)
    source.complaints.write.mode("overwrite").option("header", True).csv(f"{text}/complaints.csv")
    base = complaints.follow_on_incidents(spark, sf001, f"{scratch}/pairs_base")
    assert same_multiset(base, complaints.follow_on_incidents(spark, text, f"{scratch}/pairs_csv"))


def test_upsert_keeps_the_greatest_row_and_writes_only_changes(spark, scratch):
    from paddock.sources.keyed import upsert

    path, schema = f"{scratch}/upserted", "k string, v long"
    merge = lambda rows: sorted(map(tuple, upsert(path, spark.createDataFrame(rows, schema), ["k"], F.col("v")).collect()), key=str)
    assert merge([]) == []
    assert merge([("a", 1), ("b", 1), ("b", 1), (None, 1)]) == [("a", 1), ("b", 1), (None, 1)]
    assert merge([("a", 0), ("b", 2), (None, None)]) == [("a", 1), ("b", 2), (None, 1)]
    assert merge([("a", 1), ("b", 2)]) == [("a", 1), ("b", 2), (None, 1)]
    assert spark.read.parquet(path).count() == 4


def test_follow_on_prunes_borough_partitions(spark, sf001, scratch):
    """On a complaint log partitioned by borough text, the borough test prunes whole directories."""
    from paddock.sources.writers import write_parquet

    folder = f"{scratch}/by_borough"
    write_parquet(TableFolder(spark, sf001).complaints, f"{folder}/complaints", partition_by="boro_nm")
    parted = complaints.follow_on_incidents(spark, folder, f"{scratch}/pairs_parted")
    flat = complaints.follow_on_incidents(spark, sf001, f"{scratch}/pairs_flat")
    assert same_multiset(flat, parted)
    from paddock.operators.complaints import follow_on_incidents

    plan = follow_on_incidents(TableFolder(spark, folder).complaints)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "boro_nm" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_key_cardinality_counts_null_once(spark):
    from paddock.sources.writers import key_cardinality

    df = spark.createDataFrame([("a", 1), ("A", None), (None, None), ("a ", 2)], "t string, n long")
    got = {r.column_name: (r.distinct_values, r.rows) for r in key_cardinality(df, ["t", "n"]).collect()}
    assert got == {"t": (4, 4), "n": (3, 4)}
    empty = {r.column_name: r.distinct_values for r in key_cardinality(df.limit(0), ["t"]).collect()}
    assert empty == {"t": 0}
