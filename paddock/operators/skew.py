"""Joins whose keys may be very unequal: one key can hold a third of all rows without filling one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key counts as frequent with more than one in so many rows, so there are fewer frequent keys than this.
HOT_KEYS = 1000


def frequent(counts: DataFrame, count: str) -> DataFrame:
    """The rows of ``counts`` (one per key) that hold more than 1 / ``HOT_KEYS`` of the total: fewer than ``HOT_KEYS`` rows."""
    total = counts.agg(F.coalesce(F.sum(count), F.lit(0))).scalar()
    return counts.where(F.col(count) * HOT_KEYS > total)


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], often: DataFrame) -> DataFrame:
    """``rows`` with the other columns of ``table``, which has one row per key; NULL where it has none.

    ``often`` are the table's rows for frequent keys, fewer than ``HOT_KEYS``. They are broadcast, and the rows that find their
    key there spread over the tasks of the join that serves all other keys. ``keys`` are whole numbers; ``rows`` stay as
    they are, repeated ones included.
    """
    values = [c for c in table.columns if c not in keys]
    marked = rows.join(F.broadcast(often.select(*keys, F.struct(*values).alias("_often"))), keys, "left")
    rare, first = F.col("_often").isNull(), F.col(keys[0])
    dealt = marked.withColumns({"_rare": rare, "_key": F.when(rare, first.cast("long")).otherwise(F.xxhash64(*rows.columns))})
    others = table.select(F.lit(True).alias("_rare"), first.cast("long").alias("_key"), *keys[1:], F.struct(*values).alias("_seldom"))
    found = F.coalesce("_often", "_seldom")
    return dealt.join(others, ["_rare", "_key", *keys[1:]], "left").select(*rows.columns, *[found[v].alias(v) for v in values])
