"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``<name>.sql`` beside this file computes report ``<name>`` over the
input tables registered as views under their table names. Tests compare
the Spark reports with these statements.
"""

from __future__ import annotations

from importlib import resources


SQL_PACKAGES = ("logweave.plans.sql", "logweave.operators.sql")


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file of the SQL packages."""
    out = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
