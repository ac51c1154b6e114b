"""Staging and the fact table at grain (order, product)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmart.functions.columns import CALENDAR_START, simulated_unit_price, synthetic_date
from basketmart.operators.joins import broadcast_if_bounded, broadcast_products
from basketmart.schemas import FACT_COLUMNS, STG_ORDER_LINES

STG_COLUMNS = [f.name for f in STG_ORDER_LINES.fields]


def stg_order_lines(headers: DataFrame, basket_lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Attach the current order header to every basket line.

    Lines without a header and headers without lines drop out (inner join);
    repeated lines stay repeated.  ``headers`` is normally the output of
    ``current_order_headers``, which is already hash-partitioned by
    ``order_id``, so only the lines are shuffled for this join.  ``carry``
    names further columns of either side to keep.
    """
    lines = basket_lines.select(
        "order_id",
        "product_id",
        "add_to_cart_order",
        "reordered",
        F.col("ingested_at").alias("line_ingested_at"),
        *[column for column in carry if column in basket_lines.columns],
    )
    return headers.drop("ingested_at").join(lines, "order_id", "inner").select(*STG_COLUMNS, *carry)


def assign_order_dates(headers: DataFrame, start: dt.date = CALENDAR_START) -> DataFrame:
    """Synthetic order dates: a customer's n-th order falls on calendar day n.

    ``order_date_id`` is ``order_number``; values beyond the calendar are kept,
    without a date if no date can stand for them.
    """
    return headers.select(
        "order_id",
        F.col("order_number").cast("int").alias("order_date_id"),
        synthetic_date("order_number", start).alias("order_date"),
    )


def assign_order_dates_by_timestamp(headers: DataFrame, start: dt.date = CALENDAR_START) -> DataFrame:
    """Real order dates from the wall-clock placement time, keyed into the calendar."""
    order_date = F.to_date(F.col("order_ts").cast("timestamp_ntz"))
    return headers.select(
        "order_id",
        (F.datediff(order_date, F.lit(start)) + F.lit(1)).cast("int").alias("order_date_id"),
        order_date.alias("order_date"),
    )


def product_unit_prices(dim_product_df: DataFrame, base_prices: DataFrame) -> DataFrame:
    """Simulated unit price of every dimension product.

    NULL when the product's department has no base price.  ``base_prices`` has
    one row per department, a fixed-size lookup that is broadcast.
    """
    prices = base_prices.select("department_id", "department_base_price")
    return dim_product_df.select("product_id", "department_id").join(
        broadcast_if_bounded(prices), "department_id", "left"
    ).select(
        "product_id",
        "department_id",
        simulated_unit_price("department_base_price", "product_id").alias("unit_price"),
    )


def with_unit_price(lines: DataFrame, unit_prices: DataFrame) -> DataFrame:
    """Lines with the ``unit_price`` of their product, NULL if it has none."""
    return lines.join(broadcast_products(unit_prices.select("product_id", "unit_price")), "product_id", "left")


def fact_orders(stg: DataFrame, unit_prices: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Fact rows at grain (order, product), one per staged line.

    Nothing is deduplicated, so repeated lines reach the grain check.  The
    price join is a left join: lines with a NULL, unknown or unpriced product
    keep a NULL price and revenue for the reconciliation check.  The price
    list grows with the catalogue: up to a few million products it is broadcast, beyond
    that a hot product is split by adaptive skew-join handling.  Without
    ``unit_prices``, the staged lines already hold their ``unit_price``: lines priced
    before they met their header stay partitioned by order, so that figures per order
    need no further shuffle.  ``carry`` names staged columns to keep beside the fact's own.
    """
    priced = stg if unit_prices is None else with_unit_price(stg, unit_prices)
    quantity = F.lit(1).cast("int")
    return priced.select(
        "order_id",
        "product_id",
        F.col("user_id").alias("customer_id"),
        F.col("order_number").cast("int").alias("order_date_id"),
        quantity.alias("quantity"),
        "unit_price",
        (quantity * F.col("unit_price")).cast("decimal(18,4)").alias("revenue"),
        "add_to_cart_order",
        "reordered",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
        *carry,
    ).select(*FACT_COLUMNS, *carry)
