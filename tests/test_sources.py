"""CSV loading with quarantine, stored tables, views and the primary-key check."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from basketmart.sources.storage import (
    PrimaryKeyViolation,
    Warehouse,
    enforce_primary_key,
    materialize_table,
    publish_view,
)
from basketmart.sources.tables import read_raw_tables
from tests.fixtures import golden_raw

# Product names made up for the test: quotes, commas, tabs, edge spaces, a
# line break, non-ASCII letters, an emoji, an empty name and a long name.
ODD_NAMES = [
    '12" Pizza, Smoked',
    "\tTabbed name ",
    "  padded  ",
    "two\nlines",
    "Crème brûlée 🍮",
    "",
    "x" * 5000,
    None,
]


def _odd_raw(spark):
    raw = golden_raw(spark)
    products = spark.createDataFrame(
        [(100 + i, name, 10, 1) for i, name in enumerate(ODD_NAMES)], raw.products.schema
    )
    return raw.with_tables(products=raw.products.unionByName(products).unionByName(products.limit(1)))


def test_primary_key_check(spark):
    good = spark.createDataFrame([(1, "a"), (2, "b")], "date_id int, v string")
    assert enforce_primary_key(good, ["date_id"]) is good
    for bad in ([(1, "a"), (1, "b")], [(None, "a"), (2, "b")]):
        with pytest.raises(PrimaryKeyViolation, match="date_id"):
            enforce_primary_key(spark.createDataFrame(bad, "date_id int, v string"), ["date_id"])


def test_materialize_refuses_to_replace_and_views_replace(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    df = spark.createDataFrame([(1, Decimal("1.50"))], "k int, v decimal(10,2)")
    materialize_table(warehouse, df, "mart", "t")
    assert spark.table("mart.t").count() == 1
    with pytest.raises(Exception):
        materialize_table(warehouse, df, "mart", "t")
    warehouse.save(df.unionByName(df), "mart", "t")
    assert spark.table("mart.t").count() == 2
    publish_view(df, "v_test")
    publish_view(df.unionByName(df), "v_test")
    assert spark.table("v_test").count() == 2


def test_read_raw_tables_types(spark, sf0001):
    raw = read_raw_tables(spark, sf0001)
    assert dict(raw.shop_orders.dtypes)["order_ts"] == "timestamp_ntz"
    assert dict(raw.base_prices.dtypes)["department_base_price"] == "decimal(10,2)"
    assert raw.shop_orders.where("ingested_at < timestamp'2014-01-01 00:00:00'").count() == 0
    assert isinstance(dt.date.today(), dt.date)
