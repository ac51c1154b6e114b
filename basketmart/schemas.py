"""Declared schemas of the raw tables and of the mart.

Every field is nullable so that damaged rows can still be loaded and then
caught by the data-quality checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

BASKET_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("department_id", T.IntegerType()),
    ]
)

AISLES = T.StructType(
    [
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("aisle", T.StringType()),
    ]
)

DEPARTMENTS = T.StructType(
    [
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department", T.StringType()),
    ]
)

BASE_PRICES = T.StructType(
    [
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department_base_price", T.DecimalType(10, 2)),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "basket_lines": BASKET_LINES,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "base_prices": BASE_PRICES,
}

STG_ORDER_LINES = T.StructType(
    [f for f in SHOP_ORDERS.fields if f.name != "ingested_at"]
    + [
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
        T.StructField("line_ingested_at", T.TimestampType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("dow", T.IntegerType()),
        T.StructField("date_iso", T.StringType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("aisle", T.StringType()),
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department", T.StringType()),
    ]
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("first_order_number", T.IntegerType()),
        T.StructField("last_order_number", T.IntegerType()),
        T.StructField("max_days_since_prior", T.DoubleType()),
    ]
)

FACT_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(18, 4)),
        T.StructField("revenue", T.DecimalType(18, 4)),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_ORDERS.fields]
