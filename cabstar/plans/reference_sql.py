"""Reference SQL for the reports, used by the test-suite as an independent check.

Each ``sql/<name>.sql`` file states a job's result in plain SQL (DuckDB dialect) over the
raw tables registered under their own names. ``trip_rows.sql`` is a shared ``WITH`` prelude
defining the staged feeds, the fact trips, the location members and the calendar; a body may
extend it with ``, more AS (...)`` before its final ``SELECT``.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "trip_rows"


def reference_sql(name: str) -> str:
    """The full reference statement for the job ``name``."""
    folder = resources.files("cabstar.plans").joinpath("sql")
    prelude = folder.joinpath(f"{PRELUDE}.sql").read_text()
    body = folder.joinpath(f"{name}.sql").read_text()
    return prelude + body


def available() -> list[str]:
    folder = resources.files("cabstar.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != f"{PRELUDE}.sql")
