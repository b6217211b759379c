"""Reference SQL for the jobs whose result a plain SQL statement can state.

Each ``sql/<job>.sql`` file computes the job's expected result over views named
after the input tables.  Tests run it in an embedded SQL engine and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str | None:
    """The SQL stating ``job``'s result, or None when there is none."""
    path = resources.files("encore.plans") / "sql" / f"{job}.sql"
    return path.read_text() if path.is_file() else None


def jobs_with_reference_sql() -> list[str]:
    """Names of the jobs that have a reference SQL file."""
    folder = resources.files("encore.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
