"""Reference SQL for the jobs whose result can be stated in plain SQL.

Each ``sql/<job>.sql`` file states, in DuckDB's dialect over views named like the tables, what the
job of the same name returns. The test-suite runs both and compares the rows; the SQL is a check
of the Spark plans, never executed by them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return resources.files("paddock.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("paddock.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
