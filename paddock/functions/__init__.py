"""Column expressions shared by the operators. All of them are built-in Spark expressions."""

from paddock.functions.durations import duration_kind, format_duration, parse_duration
from paddock.functions.numeric import lenient_double, lenient_int, lenient_long, round_half_up, round_ratio
from paddock.functions.text import canonical_text, concat_strict, is_missing_marker, null_marker
from paddock.functions.timestamps import parse_date, parse_wall_clock, epoch_seconds

__all__ = [
    "duration_kind",
    "format_duration",
    "parse_duration",
    "lenient_double",
    "lenient_int",
    "lenient_long",
    "round_half_up",
    "round_ratio",
    "canonical_text",
    "concat_strict",
    "is_missing_marker",
    "null_marker",
    "parse_date",
    "parse_wall_clock",
    "epoch_seconds",
]
