"""Reference SQL (DuckDB dialect) stating what each query with a fixed answer
returns over the raw tables, registered as views under their table names.

The files double as executable documentation of each query's semantics and
are what the test suite compares the Spark jobs with.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
