"""Complaint-log jobs over a folder of tables (``<data_dir>/complaints.parquet``).

Jobs whose output is a stored table write it under the session's shared folder (see
``paddock.session``) and return the stored rows, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import complaints as ops
from paddock.operators import shifts
from paddock.operators.sketches import approx_distinct_by, heavy_hitters
from paddock.session import job_dir, ship_package
from paddock.sources.keyed import upsert
from paddock.sources.tables import TableFolder
from paddock.sources.writers import write_parquet
from paddock.functions.timestamps import parse_date


def _complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).complaints


def follow_on_incidents(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Same-day follow-on pairs, written as Parquet (overwriting) and returned from storage."""
    pairs = ops.follow_on_incidents(_complaints(spark, data_dir))
    out = output or job_dir(spark, "follow_on_incidents", data_dir)
    write_parquet(pairs, out)
    return spark.read.parquet(out)


def follow_on_incidents_across_midnight(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Follow-on pairs without the same-date rule, written as Parquet and returned from storage."""
    pairs = ops.follow_on_incidents(_complaints(spark, data_dir), same_day=False)
    out = output or job_dir(spark, "follow_on_incidents_across_midnight", data_dir)
    write_parquet(pairs, out)
    return spark.read.parquet(out)


def follow_on_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each qualifying complaint with its number of follow-on complaints within two hours."""
    return ops.follow_on_pair_counts(_complaints(spark, data_dir))


def complaint_repeat_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often complaints recur at the same precinct and premises type within a week."""
    return ops.repeat_places(_complaints(spark, data_dir))


def complaint_start_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock start timestamp and year of every complaint row."""
    return ops.complaint_start_timestamps(_complaints(spark, data_dir))


def complaint_location_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where-in-premises and premises type joined into one location label."""
    return ops.complaint_location_labels(_complaints(spark, data_dir))


def borough_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw borough spelling with its canonical name and row count."""
    return ops.borough_name_cleanup(_complaints(spark, data_dir))


def latest_complaint_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per complaint number: the version with the latest report date."""
    return ops.latest_complaint_version(_complaints(spark, data_dir))


def complaints_by_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complaints per canonical borough and start hour, with the borough share."""
    return ops.complaints_by_borough_hour(_complaints(spark, data_dir))


def report_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from start to report per borough and law category."""
    return ops.report_delay_stats(_complaints(spark, data_dir))


def offense_mix_by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence-code counts and shares per precinct, with the leading code."""
    return ops.offense_mix_by_precinct(_complaints(spark, data_dir))


def approx_distinct_offenses_by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct offence codes and exact rows per precinct."""
    return approx_distinct_by(_complaints(spark, data_dir), "addr_pct_cd", "ky_cd", 0.01, "approxCodes")


def heavy_hitter_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premises types holding at least one percent of complaints."""
    return heavy_hitters(_complaints(spark, data_dir), "prem_typ_desc", 0.01)


def approx_daily_distinct_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct complaint numbers per start date."""
    c = _complaints(spark, data_dir)
    return c.groupBy(parse_date("cmplnt_fr_dt").alias("start_date")).agg(
        F.approx_count_distinct("cmplnt_num", 0.01).alias("approxComplaints"))


def complaint_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Types and validates the log, quarantines bad rows with a reason, keeps the latest version of
    each complaint and stores it partitioned by borough. Returns the stored good rows.

    Output folders: ``<output>/complaints`` (good rows, by ``borough``) and ``<output>/quarantine``.
    """
    out = output or job_dir(spark, "complaint_ingest", data_dir)
    typed = ops.typed_complaints(_complaints(spark, data_dir))
    write_parquet(typed.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    write_parquet(ops.latest_good_records(typed), f"{out}/complaints", partition_by="borough")
    return spark.read.parquet(f"{out}/complaints").select(*ops.INGEST_COLUMNS)


UPSERT_COLUMNS = ["cmplnt_num", "rpt_dt", "cmplnt_fr_dt", "cmplnt_fr_tm", "ky_cd", "ofns_desc", "boro_nm"]


def complaint_upsert_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merges the log into a stored table keyed by complaint number; a later (or equal) report date
    replaces the stored row. Applying the same input again leaves the table unchanged."""
    path = table or job_dir(spark, "complaint_upsert_merge", data_dir)
    report = F.coalesce(parse_date("rpt_dt"), F.lit(ops.EARLIEST).cast("date"))
    return upsert(path, _complaints(spark, data_dir).select(*UPSERT_COLUMNS), ["cmplnt_num"], report)


def complaint_yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly complaint counts by borough and law category with subtotals and the change from the year before."""
    return ops.yearly_report(_complaints(spark, data_dir))


def peak_concurrent_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most incidents in progress at once per precinct and day, and when."""
    return ops.peak_concurrent_incidents(_complaints(spark, data_dir))


def near_repeat_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every complaint, how many of the same offence happened within 500 metres in the four weeks before."""
    ship_package(spark)
    return ops.near_repeats(_complaints(spark, data_dir))


def complaint_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints of each month reported by December 2022, how many to expect in all, and how many came."""
    return ops.report_nowcast(_complaints(spark, data_dir))


def complaint_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of constant complaint level per precinct, with the change from the period before."""
    return shifts.complaint_change_points(_complaints(spark, data_dir))
