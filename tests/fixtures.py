"""Small hand-built tables with known answers.

All rows are made up for the tests.  The golden tables cover: a week that
starts in the previous year, a Monday and a Sunday, an ISO week 53, a month
with no orders, a cohort that comes back after twelve months, two products
sharing a name, a price with a fraction of a cent, a product in an unknown
aisle, a header without lines and a line without a header.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from basketmart.schemas import (
    AISLES,
    BASE_PRICES,
    BASKET_LINES,
    DEPARTMENTS,
    FACT_ORDERS,
    PRODUCTS,
    SHOP_ORDERS,
)
from basketmart.sources.tables import RawTables

START = dt.date(2015, 1, 1)
UTC = dt.timezone.utc

PRODUCT_ROWS = [
    (1, "Apple", 10, 1),
    (2, "Pear", 10, 1),
    (5, "Milk", 20, 2),
    (6, '9" Pie, Apple', 10, 1),
    (7, "Ghost", 99, 1),
    (9, "Milk", 20, 2),
]

# order_id, user_id, order_number, days_since_prior_order, products
ORDERS = [
    (100, 1, 1, None, [1, 2, 5]),
    (101, 1, 5, 4.0, [1]),
    (102, 1, 32, 27.0, [5, 9]),
    (103, 1, 366, 334.0, [1]),
    (200, 2, 1, None, [1, 6]),
    (201, 2, 4, 3.0, [9]),
    (300, 3, 32, None, [2, 5]),
    (301, 3, 33, 1.0, []),
]


def _placed(order_number: int) -> dt.datetime:
    return dt.datetime.combine(START + dt.timedelta(days=order_number - 1), dt.time(10, 30))


def golden_raw(spark: SparkSession) -> RawTables:
    headers = []
    lines = []
    for order_id, user_id, number, gap, products in ORDERS:
        placed = _placed(number)
        landed = placed.replace(tzinfo=UTC) + dt.timedelta(hours=1)
        dow = (placed.isoweekday()) % 7
        headers.append((order_id, user_id, number, dow, placed.hour, gap, placed, landed))
        for position, product in enumerate(products, start=1):
            lines.append((order_id, product, position, 0, landed + dt.timedelta(minutes=5)))
    lines.append((999, 1, 1, 0, dt.datetime(2015, 1, 1, 12, tzinfo=UTC)))
    return RawTables(
        shop_orders=spark.createDataFrame(headers, SHOP_ORDERS),
        basket_lines=spark.createDataFrame(lines, BASKET_LINES),
        products=spark.createDataFrame(PRODUCT_ROWS, PRODUCTS),
        aisles=spark.createDataFrame([(10, "fruit"), (20, "milk")], AISLES),
        departments=spark.createDataFrame([(1, "produce"), (2, "dairy")], DEPARTMENTS),
        base_prices=spark.createDataFrame([(1, Decimal("2.00")), (2, Decimal("3.99"))], BASE_PRICES),
    )


def fault_fact(spark: SparkSession) -> DataFrame:
    """A hand-written damaged fact, one fault per row (checked against the golden dimensions)."""
    d = Decimal
    rows = [
        (1, 1, 1, 1, 1, d("2.1"), d("2.1")),
        (1, 1, 1, 1, 1, d("2.1"), d("2.1")),
        (2, 77, 1, 1, 1, d("2.0"), d("2.0")),
        (3, 1, 88, 1, 1, d("2.1"), d("9.0")),
        (4, 1, 1, 999, 2, d("2.1"), d("4.2")),
        (5, None, None, None, 1, None, None),
        (6, 2, 2, 4, None, d("2.2"), d("2.2")),
        (None, 2, 2, 5, 1, d("0.0"), d("0.0")),
    ]
    full = [r + (1, 0, 1, 1, 10, None) for r in rows]
    return spark.createDataFrame(full, FACT_ORDERS)


def empty_fact(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FACT_ORDERS)
