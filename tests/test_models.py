"""Learned jobs judged on held-out seasons and years."""

from __future__ import annotations

import numpy as np
import pandas as pd
from paddock.functions.timestamps import parse_date
from paddock.operators.complaints import start_ts
from paddock.plans import complaints
from paddock.sources.tables import TableFolder


def test_ingest_keeps_the_latest_version_of_every_good_complaint(spark, odd, scratch):
    c = TableFolder(spark, odd).complaints
    stored = complaints.complaint_ingest(spark, odd, f"{scratch}/ingest_check").toPandas()
    raw = c.select("cmplnt_num", start_ts(c).alias("start"), "boro_nm", parse_date("rpt_dt").alias("report"))
    good = raw.where("year(start) BETWEEN 2006 AND 2023 AND boro_nm IS NOT NULL").toPandas()
    latest = good.assign(report=pd.to_datetime(good["report"])).groupby("cmplnt_num", dropna=False)["report"].max()
    got = stored.assign(report=pd.to_datetime(stored["report_date"])).set_index("cmplnt_num")["report"]
    assert len(got) == len(latest) and got.index.is_unique
    assert (got.sort_index().fillna(pd.Timestamp(0)).values == latest.sort_index().fillna(pd.Timestamp(0)).values).all()
