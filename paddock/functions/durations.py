"""Lap-time durations: ``m:ss.SSS`` text to milliseconds and back.

These replace per-row Python functions with native expressions, so they run inside whole-stage code
generation and can be pushed around by the optimizer like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.text import MISSING_MARKER, as_column

# One or two minute digits, a colon, two second digits, a point and three millisecond digits,
# matching the whole text (\z: no trailing newline either).
LAP_TIME = r"^([0-9]{1,2}):([0-9]{2})\.([0-9]{3})\z"

# Score given to a missing-marker fastest lap: three minutes.
DEFAULT_MISSING_MS = 180000


def parse_duration(col: str | Column, missing_ms: int | None = DEFAULT_MISSING_MS) -> Column:
    """Milliseconds of a lap-time text.

    ``\\N`` scores ``missing_ms`` (NULL when ``missing_ms`` is None); well-formed text converts;
    NULL and anything else (blanks, seconds only, letters) give NULL.
    """
    c = as_column(col)
    value = (
        F.regexp_extract(c, LAP_TIME, 1).cast("long") * 60000
        + F.regexp_extract(c, LAP_TIME, 2).cast("long") * 1000
        + F.regexp_extract(c, LAP_TIME, 3).cast("long")
    )
    marker = F.lit(missing_ms).cast("long") if missing_ms is not None else F.lit(None).cast("long")
    return F.when(c == F.lit(MISSING_MARKER), marker).when(c.rlike(LAP_TIME), value)


def duration_kind(col: str | Column) -> Column:
    """'marker', 'null', 'valid' or 'malformed' for a lap-time text."""
    c = as_column(col)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == F.lit(MISSING_MARKER), F.lit("marker"))
        .when(c.rlike(LAP_TIME), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )


def format_duration(col: str | Column) -> Column:
    """Non-negative milliseconds as ``m:ss.SSS`` with unpadded minutes; NULL stays NULL."""
    ms = as_column(col).cast("long")
    minutes = F.floor(ms / 60000).cast("long")
    seconds = F.pmod(F.floor(ms / 1000).cast("long"), F.lit(60))
    millis = F.pmod(ms, F.lit(1000))
    return F.when(ms.isNotNull(), F.format_string("%d:%02d.%03d", minutes, seconds, millis))
