"""Reference SQL, in DuckDB's dialect, stating what some jobs return over the stored tables.

Each ``NAME.sql`` file computes the same rows as the job ``NAME``; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every reference query in this folder."""
    folder = resources.files(__package__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
