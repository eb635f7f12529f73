"""Expected-result SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is written for DuckDB over the same tables
registered as views under their table names.  The test suite runs them and
compares the Spark jobs' rows with theirs.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """{job name: SQL text} for every expected-result query shipped with the package."""
    folder = resources.files("tripzones.plans").joinpath("sql")
    return {
        p.name[: -len(".sql")]: p.read_text()
        for p in sorted(folder.iterdir(), key=lambda p: p.name)
        if p.name.endswith(".sql")
    }
