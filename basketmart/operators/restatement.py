"""Weekly figures as they stood at the time, and how they changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmart.functions.columns import utc_date, week_start
from basketmart.operators.counters import count_changes, headline_figures
from basketmart.operators.kpis import MONEY_SUM

_DAY_MICROS = 86_400_000_000


def header_weeks(shop_orders: DataFrame) -> DataFrame:
    """Per header version that counts for its week: ``order_id, week_start, close_micros, closed, current``.

    A week closes at 00:00 UTC on the Monday after it.  A version is
    ``closed`` if it was the latest one known when its own week closed, and
    ``current`` if no later version has landed.  A correction that moves an
    order to another week thus leaves one row in each.
    """
    versions = shop_orders.groupBy("order_id", "ingested_at").agg(F.first("order_ts").alias("order_ts"))
    landed = F.unix_micros("ingested_at")
    replaced = F.lead(landed).over(Window.partitionBy("order_id").orderBy("ingested_at"))
    week = week_start(F.to_date(F.col("order_ts").cast("timestamp_ntz")))
    close = (F.unix_date("week_start").cast("long") + 7) * _DAY_MICROS
    return (
        versions.select("order_id", week.alias("week_start"), landed.alias("landed"), replaced.alias("replaced"))
        .where(F.col("week_start").isNotNull())
        .withColumn("close_micros", close)
        .select(
            "order_id",
            "week_start",
            "close_micros",
            (
                (F.col("landed") < F.col("close_micros"))
                & (F.col("replaced").isNull() | (F.col("replaced") >= F.col("close_micros")))
            ).alias("closed"),
            F.col("replaced").isNull().alias("current"),
        )
        .where(F.col("closed") | F.col("current"))
    )


def kpi_weekly_restatement(shop_orders: DataFrame, basket_lines: DataFrame, unit_prices: DataFrame) -> DataFrame:
    """Revenue and orders per week as they stood at its close and as they stand now.

    Lines meet the few header versions of their own order only, and are summed
    per week and order before the weekly totals, so no distinct count of
    orders crosses the network.
    """
    lines = (
        basket_lines.select("order_id", "product_id", F.unix_micros("ingested_at").alias("line_landed"))
        .join(unit_prices.select("product_id", "unit_price"), "product_id", "left")
        .join(header_weeks(shop_orders), "order_id", "inner")
        .withColumn("closed", F.col("closed") & (F.col("line_landed") < F.col("close_micros")))
        .where(F.col("closed") | F.col("current"))
    )
    per_order = lines.groupBy("week_start", "order_id").agg(
        F.sum(F.when(F.col("closed"), F.col("unit_price"))).alias("closed_revenue"),
        F.sum(F.when(F.col("current"), F.col("unit_price"))).alias("current_revenue"),
        F.max("closed").alias("closed"),
        F.max("current").alias("current"),
    )
    zero = F.lit(0).cast(MONEY_SUM)
    change = F.coalesce("current_revenue", zero) - F.coalesce("closed_revenue", zero)
    return (
        per_order.groupBy("week_start")
        .agg(
            F.sum("closed_revenue").cast(MONEY_SUM).alias("closed_revenue"),
            F.sum("current_revenue").cast(MONEY_SUM).alias("current_revenue"),
            F.count_if("closed").alias("closed_orders"),
            F.count_if("current").alias("current_orders"),
        )
        .select(
            "week_start",
            "closed_revenue",
            "current_revenue",
            change.cast("decimal(29,4)").alias("revenue_change"),
            "closed_orders",
            "current_orders",
        )
        .orderBy("week_start")
    )


def weekly_reviews(shop_orders: DataFrame, basket_lines: DataFrame, unit_prices: DataFrame) -> DataFrame:
    """KPI cards and main check counts as they stood at each Monday 00:00 UTC, one row per week.

    A review knows the rows that landed before it, so it never changes later.  Every landed row
    is read once, however many reviews there are: each week only adds its changes.
    """
    review = F.date_add(week_start(utc_date("ingested_at")), 7).alias("review_date")
    headers, lines = shop_orders.select("*", review), basket_lines.select("*", review)
    landed = [rows.agg(F.min("review_date").alias("first"), F.max("review_date").alias("last")) for rows in (headers, lines)]
    span = landed[0].union(landed[1]).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    mondays = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("review_date"))
    return headline_figures(count_changes(headers, lines, "review_date"), "review_date", unit_prices, mondays)
