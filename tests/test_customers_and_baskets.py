"""Clean fact, restated weeks, shared baskets, next-basket chances and lasting views."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from basketmart.operators import affinity, quality, restatement
from basketmart.plans import jobs
from basketmart.schemas import BASKET_LINES, SHOP_ORDERS
from basketmart.session import warehouse_for
from basketmart.sources.storage import Warehouse

UTC = dt.timezone.utc


def test_clean_and_rejected_rows_make_up_the_fact(spark, sf0001):
    clean = jobs.build_clean_fact(spark, sf0001)
    rejected = Warehouse(spark, warehouse_for(spark, sf0001)).read("mart", "fact_rejected")
    fact = jobs.build_fact_orders(spark, sf0001)
    together = clean.unionByName(rejected.drop("reason"))
    assert together.exceptAll(fact).isEmpty() and fact.exceptAll(together).isEmpty()
    assert quality.qa_grain(clean).isEmpty()
    assert quality.qa_null_rates(clean).where("null_count > 0").isEmpty()
    reasons = {"null_key", "unknown_product", "unknown_date", "unpriced", "repeated"}
    assert {r["reason"] for r in rejected.select("reason").distinct().collect()} <= reasons


def test_a_correction_moves_an_order_between_weeks(spark):
    # Made-up order: placed in the week of 5 January, corrected to the next week after that week closed.
    first, second = dt.datetime(2015, 1, 6, 9), dt.datetime(2015, 1, 13, 9)
    orders = spark.createDataFrame(
        [
            (1, 7, 1, 2, 9, None, first, dt.datetime(2015, 1, 6, 10, tzinfo=UTC)),
            (1, 7, 1, 2, 9, None, second, dt.datetime(2015, 1, 14, 10, tzinfo=UTC)),
            (2, 7, 2, 2, 9, None, None, dt.datetime(2015, 1, 14, 10, tzinfo=UTC)),
        ],
        SHOP_ORDERS,
    )
    lines = spark.createDataFrame(
        [
            (1, 5, 1, 0, dt.datetime(2015, 1, 11, 23, 59, tzinfo=UTC)),
            (1, 5, 2, 0, dt.datetime(2015, 1, 12, 0, 0, tzinfo=UTC)),
            (1, 6, 3, 0, dt.datetime(2015, 1, 30, tzinfo=UTC)),
            (2, 5, 1, 0, dt.datetime(2015, 1, 14, tzinfo=UTC)),
        ],
        BASKET_LINES,
    )
    prices = spark.createDataFrame([(5, Decimal("2.0000"))], "product_id long, unit_price decimal(18,4)")
    rows = [tuple(r) for r in restatement.kpi_weekly_restatement(orders, lines, prices).collect()]
    assert rows == [
        (dt.date(2015, 1, 5), Decimal(2), None, Decimal(-2), 1, 0),
        (dt.date(2015, 1, 12), Decimal(4), Decimal(4), Decimal(0), 1, 1),
    ]


def test_shared_baskets_by_hand(spark):
    baskets = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (4, 3)], "order_id long, product_id long")
    rows = sorted(tuple(r) for r in affinity.products_bought_together(baskets, min_orders=2).collect())
    assert rows == [(1, 2, 2, 2 / 3, 4 / 3), (2, 1, 2, 1.0, 4 / 3)]
    assert affinity.products_bought_together(baskets.limit(0), min_orders=2).isEmpty()


def test_next_basket_beats_a_constant_share(spark, sf001):
    rows = jobs.predict_next_basket(spark, sf001)
    assert rows.columns == ["customer_id", "product_id", "bought", "probability"]
    assert rows.where("NOT (probability > 0 AND probability < 1)").isEmpty()
    warehouse = Warehouse(spark, warehouse_for(spark, sf001))
    reached = warehouse.read("mart", "next_basket_quality").first()
    assert reached["log_loss"] <= 0.9 * reached["constant_log_loss"]
    assert warehouse.read("mart", "next_basket").where(F.col("probability").isNull()).isEmpty()


def test_calendar_views_outlive_the_session_and_follow_the_table(spark, sf0001):
    jobs.publish_calendar_views(spark, sf0001)
    jobs.publish_calendar_views(spark, sf0001)
    other = spark.newSession()
    assert other.table("mart.v_date_week").where("date = DATE'2016-01-01'").first()["iso_year_week"] == "2015-53"
    shorter = spark.table("mart.dim_date").where("date_id <= 31").checkpoint()
    Warehouse(spark, warehouse_for(spark, sf0001)).save(shorter, "mart", "dim_date")
    assert spark.newSession().table("mart.v_date_month").count() == 31
    other.catalog.refreshTable("mart.dim_date")
    assert other.table("mart.v_date_month").count() == 31
