"""SQL surface: the duration parser, the duration formatter and the row-mean score as SQL functions.

They are SQL-bodied temporary functions, so Spark inlines their expressions into the plan: no Python
worker is involved and whole-stage code generation covers them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Spark SQL text: string literals process backslash escapes, so '\\N' is the two-character marker.
SQL_FUNCTIONS = {
    "lap_ms": r"""
        CREATE OR REPLACE TEMPORARY FUNCTION lap_ms(t STRING, missing_ms BIGINT)
        RETURNS BIGINT
        RETURN CASE
            WHEN t = '\\N' THEN missing_ms
            WHEN t RLIKE '^([0-9]{1,2}):([0-9]{2})\\.([0-9]{3})\\z' THEN
                CAST(regexp_extract(t, '^([0-9]{1,2}):([0-9]{2})\\.([0-9]{3})\\z', 1) AS BIGINT) * 60000
                + CAST(regexp_extract(t, '^([0-9]{1,2}):([0-9]{2})\\.([0-9]{3})\\z', 2) AS BIGINT) * 1000
                + CAST(regexp_extract(t, '^([0-9]{1,2}):([0-9]{2})\\.([0-9]{3})\\z', 3) AS BIGINT)
        END
    """,
    "lap_text": r"""
        CREATE OR REPLACE TEMPORARY FUNCTION lap_text(ms BIGINT)
        RETURNS STRING
        RETURN CASE WHEN ms IS NOT NULL THEN
            format_string('%d:%02d.%03d', CAST(floor(ms / 60000) AS BIGINT),
                          pmod(CAST(floor(ms / 1000) AS BIGINT), 60), pmod(ms, 1000))
        END
    """,
    "mean_score": r"""
        CREATE OR REPLACE TEMPORARY FUNCTION mean_score(a DOUBLE, b DOUBLE, c DOUBLE)
        RETURNS DOUBLE
        RETURN (a + b + c) / 3
    """,
    "floor_mean_score": r"""
        CREATE OR REPLACE TEMPORARY FUNCTION floor_mean_score(a BIGINT, b BIGINT, c BIGINT)
        RETURNS BIGINT
        RETURN CAST(floor((a + b + c) / 3) AS BIGINT)
    """,
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Registers ``lap_ms``, ``lap_text``, ``mean_score`` and ``floor_mean_score`` in the session."""
    for body in SQL_FUNCTIONS.values():
        spark.sql(body)
    return list(SQL_FUNCTIONS)
