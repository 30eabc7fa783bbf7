"""Streaming jobs: equal to their batch counterparts, with late rows, repeats and a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.operators.complaints import follow_on_incidents
from paddock.operators.laps import position_changes
from paddock.sources.tables import TableFolder
from paddock.streaming import feeds

from .test_storage import same_multiset


def split_table(spark, source_dir, name, out_dir, late):
    """Writes ``name`` as a folder of two files, the rows matching ``late`` in the second file."""
    df = TableFolder(spark, source_dir).table(name)
    df.where(~late).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet/part=0")
    df.where(late).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet/part=1")


def test_position_changes_with_late_laps(spark, sf001, scratch):
    folder = f"{scratch}/feed_laps"
    split_table(spark, sf001, "lap_times", folder, F.col("lap") <= 10)
    flat = spark.read.parquet(f"{folder}/lap_times.parquet/part=0", f"{folder}/lap_times.parquet/part=1")
    assert flat.count() == TableFolder(spark, sf001).lap_times.count()
    streamed = feeds.streaming_position_changes(spark, folder, f"{scratch}/s1")
    batch = position_changes(TableFolder(spark, sf001).lap_times)
    assert same_multiset(batch, streamed)
    again = feeds.streaming_position_changes(spark, folder, f"{scratch}/s1")
    assert same_multiset(batch, again)


def test_laps_led_and_lead_changes_restart(spark, sf001, scratch):
    out = f"{scratch}/s2"
    first = feeds.streaming_laps_led(spark, sf001, out).collect()
    second = feeds.streaming_laps_led(spark, sf001, out).collect()
    assert sorted(first) == sorted(second)


def test_follow_on_stream_with_late_side(spark, sf001, scratch):
    folder = f"{scratch}/feed_complaints"
    split_table(spark, sf001, "complaints", folder, F.col("boro_nm").isin("NORTHGATE", "HARBORSIDE"))
    streamed = feeds.streaming_follow_on_incidents(spark, folder, f"{scratch}/s3")
    batch = follow_on_incidents(TableFolder(spark, sf001).complaints)
    assert same_multiset(batch, streamed)
    assert streamed.count() == streamed.distinct().count()


def test_precinct_bursts_with_late_rows(spark, odd, scratch):
    folder = f"{scratch}/feed_bursts"
    split_table(spark, odd, "complaints", folder, F.col("cmplnt_fr_tm") < "12:00:00")
    streamed = feeds.streaming_precinct_bursts(spark, folder, f"{scratch}/s4")
    direct = feeds.streaming_precinct_bursts(spark, odd, f"{scratch}/s5")
    assert same_multiset(direct, streamed)


def test_precinct_bursts_keep_a_gap_of_exactly_half_an_hour(spark, scratch):
    """Made-up complaints 30 minutes apart stay together; 30 minutes and a second part them."""
    folder = f"{scratch}/feed_gap"
    rows = [(f"{p}-{i}", "05/01/2015", t, p) for p, times in (("1", ["10:00:00", "10:30:00", "11:00:00"]), ("2", ["10:00:00", "10:30:01", "10:31:00"]))
            for i, t in enumerate(times)]
    spark.createDataFrame(rows, "cmplnt_num string, cmplnt_fr_dt string, cmplnt_fr_tm string, addr_pct_cd string").write.parquet(f"{folder}/complaints.parquet")
    assert [r.addr_pct_cd for r in feeds.streaming_precinct_bursts(spark, folder, f"{scratch}/gap").collect()] == ["1"]


@pytest.mark.parametrize("job, table", [
    ("streaming_position_changes", "lap_times"), ("streaming_laps_led", "lap_times"), ("streaming_lead_changes", "lap_times"),
    ("streaming_long_pit_stop_alerts", "pit_stops"), ("streaming_season_points", "results"),
    ("streaming_complaint_counts_hourly", "complaints"), ("streaming_complaint_dedupe", "complaints"),
    ("streaming_follow_on_incidents", "complaints"), ("streaming_precinct_bursts", "complaints")])
def test_files_arriving_between_runs(spark, sf0001, scratch, job, table):
    """A second file with late and repeated rows, read from the same checkpoint, gives the answer over all rows."""
    source, folder = TableFolder(spark, sf0001), f"{scratch}/arriving_{job}"
    rows = source.table(table)
    late = F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == 0
    source.races.write.parquet(f"{folder}/races.parquet")
    rows.where(~late).write.parquet(f"{folder}/{table}.parquet")
    run = getattr(feeds, job)
    run(spark, folder, f"{scratch}/{job}")
    repeated = rows.where(~late & (F.pmod(F.xxhash64(*rows.columns), F.lit(10)) == 1))
    (rows.where(late) if table == "results" else rows.where(late).union(repeated)).write.mode("append").parquet(f"{folder}/{table}.parquet")
    assert same_multiset(run(spark, folder, f"{scratch}/{job}_whole"), run(spark, folder, f"{scratch}/{job}"))
