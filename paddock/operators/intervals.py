"""Band (interval) joins: pair each left event with the right events that start within a window after it.

Spark has no range-join operator; a bare band condition plans as a nested loop. Here each row gets
the bucket ``floor(epoch / width)``; a left row is copied to its own bucket and the next one, a right
row sits in its own bucket, and the equi-join on the bucket runs as a normal shuffle (or broadcast)
hash/sort-merge join with the band as a residual condition. Every qualifying pair meets in exactly
one bucket (the right row's), so no dedupe is needed, and each row is compared only with rows
less than two widths away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.timestamps import epoch_seconds


def interval_join(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str, within_seconds: int,
                  same_day: bool = False) -> DataFrame:
    """Inner join with ``left_ts <= right_ts <= left_ts + within_seconds`` (both ends included).

    ``left_ts`` and ``right_ts`` are ``timestamp_ntz`` columns with distinct names; all other columns
    of both sides are kept. ``same_day`` also requires the two timestamps to share a calendar date.
    Remove repeated rows from the sides before the call. Nothing stands between the shuffle on the buckets and the
    join, so adaptive execution can split a bucket that holds a large share of the rows (noon, midnight).
    """
    if within_seconds <= 0:
        raise ValueError("within_seconds must be positive")
    width = F.lit(within_seconds).cast("long")
    lsec = epoch_seconds(left_ts)
    rsec = epoch_seconds(right_ts)
    lb = F.floor(lsec / width).cast("long")
    l = left.withColumn("_lsec", lsec).withColumn(
        "_bucket", F.explode(F.array(lb, lb + 1))
    )
    r = right.withColumn("_rsec", rsec).withColumn("_bucket", F.floor(F.col("_rsec") / width).cast("long"))
    keys = ["_bucket"]
    if same_day:
        l = l.withColumn("_day", F.to_date(left_ts))
        r = r.withColumn("_day", F.to_date(right_ts))
        keys.append("_day")
    band = (F.col("_rsec") >= F.col("_lsec")) & (F.col("_rsec") <= F.col("_lsec") + width)
    joined = l.join(r, keys, "inner").where(band)
    return joined.drop("_bucket", "_lsec", "_rsec", "_day")
