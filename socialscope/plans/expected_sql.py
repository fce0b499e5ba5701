"""Independent SQL statements of what the jobs return, one ``sql/<job>.sql`` file per job.

They are written for DuckDB over the landed tables registered as views under
their own names, and serve as tests of the Spark jobs: each states the same
result with different means (self-joins instead of windows, SQL JSON functions
instead of typed schemas).
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every job that has an expected-result statement."""
    folder = resources.files("socialscope.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }


EXPECTED_SQL = expected_sql()
