"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``<report>.sql`` file computes the named report over the specimen tables
registered as views under their table names.  The test suite runs them with
DuckDB and compares the results with the Spark reports.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """``{report name: SQL text}`` for every SQL file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
