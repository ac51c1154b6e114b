"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file holds the final SELECT of one query (optionally
preceded by extra common table expressions, starting with a comma); it is
appended to ``mart_prefix.sql``, which rebuilds the mart from the landed
tables.  The test-suite runs these statements in DuckDB over the same Parquet
tables and compares their rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "mart_prefix"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != _PREFIX)


def mart_prefix() -> str:
    """The shared WITH prefix that rebuilds the mart (CTEs ``headers`` ... ``baskets``)."""
    return _read(_PREFIX).rstrip() + "\n"


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    return _read(_PREFIX).rstrip() + "\n" + _read(name)
