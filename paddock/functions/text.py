"""Text helpers: the ``\\N`` missing marker, strict concatenation and canonical labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The racing files mark a missing value with these two characters; it is text, not NULL.
MISSING_MARKER = "\\N"


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing_marker(col: str | Column) -> Column:
    """True when the text is exactly the missing marker (NULL stays NULL)."""
    return as_column(col) == F.lit(MISSING_MARKER)


def null_marker(col: str | Column) -> Column:
    """The text with the missing marker turned into NULL."""
    c = as_column(col)
    return F.when(~is_missing_marker(c) | c.isNull(), c)


def concat_strict(*cols: str | Column, sep: str = " ") -> Column:
    """Joins the parts with ``sep``; any NULL part makes the whole result NULL (unlike ``concat_ws``)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(as_column(c))
    return F.concat(*parts)


def canonical_text(col: str | Column) -> Column:
    """Surrounding blanks removed and letters upper-cased; NULL stays NULL."""
    return F.upper(F.trim(as_column(col)))
