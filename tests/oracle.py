"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ("shop_orders", "basket_lines", "products", "aisles", "departments", "base_prices")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", float(value), str(value.normalize()) if value == value else str(value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, float)):
        return ("n", float(value), None)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if value is None:
        return ("0",)
    return ("s", str(value))


def _sort_key(row):
    return tuple((v[0], v[1] if len(v) > 1 else "") if v[0] != "n" else ("n", v[1]) for v in row)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(df: DataFrame, source_dir: str, sql: str, ordered: bool = False) -> None:
    """Assert equal columns and equal rows (as multisets unless ``ordered``)."""
    expected_cols, expected = duckdb_rows(source_dir, sql)
    assert df.columns == expected_cols, f"columns {df.columns} != {expected_cols}"
    actual = [tuple(_norm(v) for v in row) for row in df.collect()]
    wanted = [tuple(_norm(v) for v in row) for row in expected]
    assert len(actual) == len(wanted), f"{len(actual)} rows != {len(wanted)} expected"
    if not ordered:
        actual.sort(key=_sort_key)
        wanted.sort(key=_sort_key)
    for i, (a, w) in enumerate(zip(actual, wanted)):
        assert len(a) == len(w) and all(_close(x, y) for x, y in zip(a, w)), f"row {i}: {a} != {w}"
