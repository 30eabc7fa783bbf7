"""Lenient number parsing and exact half-up rounding.

The racing files keep numbers in text columns with ``\\N`` for "missing". Casting those under ANSI
mode raises, so every conversion here is a ``try_cast`` behind a shape check: junk becomes NULL and a
fractional value is truncated toward zero, never rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.text import as_column

# Digits with an optional fractional part: the only text accepted as a number.
NUMBER_TEXT = r"^[0-9]+(\.[0-9]*)?\z"


def lenient_double(col: str | Column) -> Column:
    """Text to double: unsigned decimal text gives its value, anything else NULL."""
    c = as_column(col)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def lenient_long(col: str | Column) -> Column:
    """Text to long: unsigned decimal text, fraction truncated; anything else NULL."""
    c = as_column(col)
    return F.when(c.rlike(NUMBER_TEXT), F.regexp_extract(c, "^([0-9]+)", 1).try_cast("long"))


def lenient_int(col: str | Column) -> Column:
    """Text to int: unsigned decimal text, fraction truncated; anything else (``\\N``, letters) NULL."""
    return lenient_double(col).try_cast("int")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative longs (kept integral until the end)."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def round_ratio(num: str | Column, den: str | Column, digits: int = 2, scale: int = 1) -> Column:
    """``round(scale * num / den, digits)`` with half-up rounding done in integer arithmetic.

    ``num`` and ``den`` must be integral (counts, or values already scaled to integers). Doing the
    rounding on integers makes the result independent of binary floating point, so a ratio of exactly
    x.xx5 always rounds up. A zero or NULL denominator gives NULL. With column names the whole
    expression is built as one SQL expression.
    """
    s = 10**digits * scale
    if isinstance(num, str) and isinstance(den, str):
        n, d = f"CAST(`{num}` AS BIGINT)", f"CAST(`{den}` AS BIGINT)"
        return F.expr(
            f"CAST(CASE WHEN {d} > 0 THEN signum({n}) * ((2 * abs({n}) * {s} + {d}) div (2 * {d})) "
            f"/ {10**digits} END AS DOUBLE)"
        )
    n = as_column(num).cast("long")
    d = as_column(den).cast("long")
    q = _floor_div(F.lit(2) * F.abs(n) * F.lit(s).cast("long") + d, F.lit(2) * d)
    return F.when(d > 0, F.signum(n) * q / F.lit(10**digits)).cast("double")


def round_half_up(col: str | Column, digits: int = 2) -> Column:
    """Half-up rounding of a double to ``digits`` places (Spark ``round`` is HALF_UP on the decimal form)."""
    return F.round(as_column(col), digits)
