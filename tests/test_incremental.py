"""Incremental refresh and streaming give the same fact as a full rebuild."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F
from basketmart.operators.headers import current_order_headers, merge_headers
from basketmart.schemas import BASKET_LINES, SHOP_ORDERS
from tests.fixtures import golden_raw

UTC = dt.timezone.utc


def _with_late_data(spark):
    """Golden tables plus a corrected header and lines that land late (made up)."""
    raw = golden_raw(spark)
    corrected = raw.shop_orders.where("order_id = 101").select(
        "order_id", "user_id", "order_number", "order_dow",
        F.lit(23).alias("order_hour_of_day"), "days_since_prior_order", "order_ts",
        F.lit(dt.datetime(2016, 3, 1, 12, tzinfo=UTC)).cast("timestamp").alias("ingested_at"),
    )
    late_lines = spark.createDataFrame(
        [
            (101, 2, 2, 1, dt.datetime(2016, 3, 2, 9, tzinfo=UTC)),
            (101, 2, 2, 1, dt.datetime(2016, 3, 2, 9, tzinfo=UTC)),
            (400, 5, 1, 0, dt.datetime(2016, 3, 3, 9, tzinfo=UTC)),
        ],
        BASKET_LINES,
    )
    late_header = spark.createDataFrame(
        [(400, 4, 2, 2, 9, 5.0, dt.datetime(2015, 1, 2, 9), dt.datetime(2016, 3, 5, 9, tzinfo=UTC))],
        SHOP_ORDERS,
    )
    return raw.with_tables(
        shop_orders=raw.shop_orders.unionByName(corrected).unionByName(late_header),
        basket_lines=raw.basket_lines.unionByName(late_lines),
    )


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_header_merge_is_order_free(spark):
    raw = _with_late_data(spark)
    h = raw.shop_orders
    early, late = h.where("ingested_at < timestamp'2016-01-01 00:00:00'"), h.where(
        "ingested_at >= timestamp'2016-01-01 00:00:00'"
    )
    one_pass = current_order_headers(h)
    assert _same_rows(merge_headers(current_order_headers(early), late), one_pass)
    assert _same_rows(merge_headers(merge_headers(current_order_headers(late), early), early), one_pass)
    assert one_pass.where("order_id = 101").first()["order_hour_of_day"] == 23


def _with_new_catalogue(raw):
    """A made-up catalogue change: product 7 gets a known aisle, 9 moves, 2 goes, and department 2 gets dearer."""
    products = raw.products.where("product_id <> 2").withColumn("aisle_id", F.when(F.col("product_id") == 7, 10).otherwise(F.col("aisle_id")))
    products = products.withColumn("department_id", F.when(F.col("product_id") == 9, 1).otherwise(F.col("department_id")))
    dearer = F.when(F.col("department_id") == 2, 1).otherwise(0)
    prices = raw.base_prices.withColumn("department_base_price", (F.col("department_base_price") + dearer).cast("decimal(10,2)"))
    return raw.with_tables(products=products, base_prices=prices)
