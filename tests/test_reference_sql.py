"""Every job with reference SQL returns the same rows as DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from paddock.plans import catalog, complaints, racing
from paddock.plans.reference import reference_names, reference_sql
from paddock.streaming import feeds

from .conftest import assert_same_rows, duck

MODULES = [racing, complaints, catalog, feeds]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


# Jobs whose rows depend on which copy of a record arrives first when copies disagree: the odd
# tables hold copies of one complaint (same number and start) with and without a borough, and the
# stream keeps the first arrival. Their per-hour totals are still fixed and are compared instead.
FIRST_ARRIVAL = {"streaming_complaint_counts_hourly": ["window_start"]}


@pytest.mark.parametrize("name", reference_names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, name, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.01" else odd
    df = job(name)(spark, data_dir)
    con = duck(data_dir)
    sql = reference_sql(name)
    if folder == "odd" and name in FIRST_ARRIVAL:
        keys = FIRST_ARRIVAL[name]
        df = df.groupBy(*keys).sum("complaints")
        sql = f"SELECT {', '.join(keys)}, sum(complaints) FROM ({sql}) GROUP BY {', '.join(keys)}"
    got = [tuple(r) for r in df.collect()]
    want = con.execute(sql).fetchall()
    assert_same_rows(got, want, df.columns)
