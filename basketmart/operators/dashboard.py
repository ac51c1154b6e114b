"""Tables behind the executive dashboard: KPI cards and trend feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmart.functions.columns import half_up_2dp, month_start, ratio, week_start
from basketmart.operators.kpis import MONEY_SUM, dated_fact

GRAINS = ("day", "week", "month")


def dashboard_kpi_cards(fact: DataFrame, min_orders: int = 2) -> DataFrame:
    """The five headline KPIs in one row.

    One chain over the fact: lines are reduced to orders (revenue, distinct
    products, customer), orders to customers, and customers to the totals.  All
    lines of an order carry the order's one customer.  Values equal the
    individual KPI operators.
    """
    per_order = fact.groupBy("order_id").agg(
        F.sum("revenue").alias("revenue"),
        F.countDistinct("product_id").alias("items"),
        F.max("customer_id").alias("customer_id"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"),
        F.count("order_id").alias("orders"),
        F.sum("items").alias("items"),
        F.count(F.lit(1)).alias("baskets"),
    )
    totals = per_customer.agg(
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.sum("items").alias("item_total"),
        F.sum("baskets").alias("basket_count"),
        ratio(F.count_if(F.col("orders") >= min_orders), F.count(F.lit(1))).alias("repeat_purchase_rate"),
    )
    return totals.select(
        "total_revenue",
        "total_orders",
        ratio("total_revenue", "total_orders").alias("avg_order_value"),
        half_up_2dp("item_total", "basket_count").alias("avg_basket_size"),
        "repeat_purchase_rate",
    )


def period_start(date_col: str, grain: str) -> F.Column:
    """Bucket a date by day, Monday week or month."""
    if grain == "day":
        return F.col(date_col)
    if grain == "week":
        return week_start(date_col)
    if grain == "month":
        return month_start(date_col)
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def dashboard_trend(fact: DataFrame, dim_date_df: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue and distinct orders per day, week or month with dated rows."""
    bucket = period_start("date", grain)
    return (
        dated_fact(fact, dim_date_df, "order_id", "revenue")
        .groupBy(bucket.alias("period_start"))
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.countDistinct("order_id").alias("orders"))
        .orderBy("period_start")
    )


def dashboard_trend_by_order_date(fact: DataFrame, order_dates: DataFrame) -> DataFrame:
    """Monthly revenue, orders and customers by real placement date.

    ``order_dates`` is one row per order (``assign_order_dates_by_timestamp``);
    the fact is reduced to one row per order before the join, so the join
    works on orders, not lines.
    """
    per_order = fact.groupBy("order_id", "customer_id").agg(F.sum("revenue").alias("revenue"))
    dated = per_order.join(order_dates.select("order_id", "order_date"), "order_id", "inner").where(
        F.col("order_date").isNotNull()
    )
    return (
        dated.groupBy(month_start("order_date").alias("month_start"))
        .agg(
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            F.countDistinct("order_id").alias("orders"),
            F.countDistinct("customer_id").alias("customers"),
        )
        .orderBy("month_start")
    )
