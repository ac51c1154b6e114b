"""The mart: raw tables -> staging -> star schema, lazily or stored."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketmart.functions.columns import CALENDAR_START
from basketmart.operators.dimensions import calendar_end, dim_customer, dim_date, dim_product
from basketmart.operators.facts import fact_orders, product_unit_prices, stg_order_lines, with_unit_price
from basketmart.operators.headers import current_order_headers
from basketmart.session import partition_for
from basketmart.sources.storage import Warehouse, enforce_primary_key
from basketmart.sources.tables import RawTables

MART_TABLES = ("stg_order_lines", "dim_date", "dim_product", "dim_customer", "fact_orders")
TABLE_LAYERS = {
    "stg_order_lines": "stg",
    "dim_date": "mart",
    "dim_product": "mart",
    "dim_customer": "mart",
    "fact_orders": "mart",
}


@dataclass(frozen=True)
class Mart:
    """The staged lines and the four star-schema tables."""

    stg_order_lines: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_orders: DataFrame
    calendar: Callable[[], DataFrame]

    @cached_property
    def dim_date(self) -> DataFrame:
        """The calendar.  Finding its last day reads the order headers, so it is built at its first use."""
        return self.calendar()


def build_mart_frames(
    spark: SparkSession,
    raw: RawTables,
    start: dt.date = CALENDAR_START,
    headers: DataFrame | None = None,
) -> Mart:
    """The whole mart as lazy DataFrames over ``raw``.

    Everything is a single logical plan for Catalyst to optimise, except the number of
    lines and products, which decide how to shuffle and join them, and the
    calendar's last day, one aggregate row that is computed once the calendar is used.
    ``headers`` may be passed when the current headers are already at hand.
    """
    partition_for(spark, raw.basket_lines.count())
    current = headers if headers is not None else current_order_headers(raw.shop_orders)
    stg = stg_order_lines(current, raw.basket_lines)
    products = dim_product(raw.products, raw.aisles, raw.departments)
    customers = dim_customer(current)
    priced_lines = with_unit_price(raw.basket_lines, product_unit_prices(products, raw.base_prices))
    return Mart(
        stg_order_lines=stg,
        dim_product=products,
        dim_customer=customers,
        fact_orders=fact_orders(stg_order_lines(current, priced_lines, carry=["unit_price"])),
        calendar=lambda: dim_date(spark, start, calendar_end(raw.shop_orders, start)),
    )


def read_mart(warehouse: Warehouse) -> Mart:
    """The stored mart of a warehouse."""
    stored = {name: warehouse.read(TABLE_LAYERS[name], name) for name in MART_TABLES}
    calendar = stored.pop("dim_date")
    return Mart(**stored, calendar=lambda: calendar)


def build_mart(spark: SparkSession, raw: RawTables, warehouse: Warehouse, start: dt.date = CALENDAR_START) -> DataFrame:
    """Build and store the five mart tables; return ``table_name, row_count``.

    Layers are created if missing.  The calendar key is validated before it
    is written.  The current headers are stored once as ``stg.order_headers``
    for staging and customers alike.  Staging is written first and the fact is built from the
    stored staging table, so the header/line join runs once.  The fact is not
    bucketed: one hot order would make one bucket, and every read of it, a
    single task.  Every table is replaced as a whole, so running twice, or
    again after a stop, leaves the same five tables.
    """
    warehouse.ensure_layers()
    headers = warehouse.save(current_order_headers(raw.shop_orders), "stg", "order_headers")
    frames = build_mart_frames(spark, raw, start, headers)
    calendar = enforce_primary_key(frames.dim_date, ["date_id"])
    stored: dict[str, DataFrame] = {}
    stored["dim_date"] = warehouse.save(calendar, "mart", "dim_date")
    stored["dim_product"] = warehouse.save(frames.dim_product, "mart", "dim_product")
    stored["dim_customer"] = warehouse.save(frames.dim_customer, "mart", "dim_customer")
    stored["stg_order_lines"] = warehouse.save(frames.stg_order_lines, "stg", "stg_order_lines")
    prices = product_unit_prices(stored["dim_product"], raw.base_prices)
    stored["fact_orders"] = warehouse.save(fact_orders(stored["stg_order_lines"], prices), "mart", "fact_orders")
    return row_counts(spark, {name: stored[name] for name in MART_TABLES}, "table_name")


def row_counts(spark: SparkSession, tables: dict[str, DataFrame], name_column: str) -> DataFrame:
    """One row per table with its row count (each count reads Parquet metadata)."""
    rows = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, f"{name_column} string, row_count bigint")
