"""Results do not depend on the shuffle partition count or on ANSI mode."""

from __future__ import annotations

import pytest

from paddock.plans import complaints, racing

from .test_storage import same_multiset

JOBS = [racing.constructor_dominance, racing.season_driver_report, racing.season_excitement,
        racing.best_driver, racing.race_pace_by_driver, complaints.follow_on_pair_counts,
        complaints.complaints_by_borough_hour, complaints.latest_complaint_version, racing.stint_pace,
        complaints.complaint_repeat_places]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_under_other_settings(spark, odd, job):
    base = spark.createDataFrame(job(spark, odd).collect(), job(spark, odd).schema)
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = job(spark, odd).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    if job is complaints.latest_complaint_version:
        keep = ["cmplnt_num", "rpt_dt", "versions"]
        assert same_multiset(base.select(*keep), spark.createDataFrame(other, base.schema).select(*keep))
    else:
        assert same_multiset(base, spark.createDataFrame(other, base.schema))
