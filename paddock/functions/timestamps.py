"""Wall-clock timestamps built from separate date and time text, free of any time zone.

The complaint log stores ``MM/dd/yyyy`` and ``HH:mm:ss`` in two text columns. Parsing them through a
zoned timestamp would move rows on daylight-saving days, so the date is parsed as a DATE, the time is
validated by shape, and the two are combined into ``timestamp_ntz`` with interval arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.text import as_column

DATE_FORMAT = "MM/dd/yyyy"
# Shape of "MM/dd/yyyy HH:mm:ss" once the date and time texts are joined by a space.
WALL_CLOCK_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# 00:00:00 to 23:59:59; 24:00:00 is not a valid time of day.
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def parse_date(col: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Text to DATE under ``fmt``; invalid or NULL text gives NULL."""
    return F.try_to_date(as_column(col), fmt)


def parse_wall_clock(date_col: str | Column, time_col: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """``MM/dd/yyyy`` date text plus ``HH:mm:ss`` text to ``timestamp_ntz``.

    NULL when either part is NULL, malformed, or not a real date and time (February 30, 24:00:00).
    One anchored shape test on the joined text, then fixed-position fields; the calendar check is
    ``try_make_timestamp_ntz``. Only the default ``fmt`` has this fast path.
    """
    if fmt != DATE_FORMAT:
        t = as_column(time_col)
        d = parse_date(date_col, fmt)
        offset = F.make_dt_interval(
            F.lit(0),
            F.regexp_extract(t, TIME_OF_DAY, 1).cast("int"),
            F.regexp_extract(t, TIME_OF_DAY, 2).cast("int"),
            F.regexp_extract(t, TIME_OF_DAY, 3).cast("int"),
        )
        return F.when(t.rlike(TIME_OF_DAY) & d.isNotNull(), d.cast("timestamp_ntz") + offset)
    text = F.concat(as_column(date_col), F.lit(" "), as_column(time_col))
    def field(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    hour, minute, second = field(12, 2), field(15, 2), field(18, 2)
    # Year 0000 does not exist in the Gregorian calendar (year-of-era starts at 1).
    valid = text.rlike(WALL_CLOCK_SHAPE) & (field(7, 4) >= 1) & (hour <= 23) & (minute <= 59) & (second <= 59)
    ts = F.try_make_timestamp_ntz(field(7, 4), field(1, 2), field(4, 2), hour, minute, second)
    return F.when(valid, ts)


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``, as long (no zone involved)."""
    c = as_column(ts)
    return (
        F.unix_date(F.to_date(c)).cast("long") * 86400
        + F.hour(c) * 3600
        + F.minute(c) * 60
        + F.second(c)
    )


def with_wall_clock(df: DataFrame, name: str, date_col: str, time_col: str) -> DataFrame:
    """``df`` plus column ``name`` holding ``parse_wall_clock(date_col, time_col)``, evaluated once.

    The value comes out of a one-element generator: later filters on ``name`` stay above it, so the
    optimizer cannot copy the parse into each predicate (a filter pushed through a plain projection
    would evaluate the whole expression again per row).
    """
    return df.select("*", F.explode(F.array(parse_wall_clock(date_col, time_col))).alias(name))
