"""DuckDB reference queries that cross-check job results without sharing code with the jobs.

Each SQL file is named after a job, uses that job's default arguments, and reads the tables and
feeds through views of the same name.
"""

from __future__ import annotations

from importlib.resources import files

_PACKAGES = ("packhouse.operators", "packhouse.streaming")


def collect_reference_sql() -> dict[str, str]:
    """Return all available reference SQL queries, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in sorted(
            (files(package) / "sql").iterdir(), key=lambda file: file.name
        )
        if file.name.endswith(".sql")
    }
