"""Why revenue changes from month to month: new, returning, growing, shrinking and lost customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmart.functions.columns import month_start
from basketmart.operators.joins import broadcast_if_bounded

MONEY_SUM = "decimal(28,4)"
PARTS = ("revenue", "new_revenue", "returned_revenue", "increase", "decrease", "lost_revenue")


def explain_revenue_growth(fact: DataFrame) -> DataFrame:
    """Each month's revenue, and its change since the previous month with rows, split by what customers did.

    ``fact`` carries ``order_ts``; rows without it are left out.  Rows without a customer form
    one customer, and a missing revenue counts as 0.  The five parts add up to the change.
    The fact is reduced to one row per customer and month before customers are followed from month to month.
    """
    month = month_start(F.to_date(F.col("order_ts").cast("timestamp_ntz"))).alias("month_start")
    spent = (
        fact.where(F.col("order_ts").isNotNull())
        .groupBy("customer_id", month)
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
        .checkpoint()
    )
    # One row per month; this window and its broadcast never see customers.
    in_time = Window.orderBy("month_start")
    months = spent.select("month_start").distinct().select(
        "month_start",
        F.lag("month_start").over(in_time).alias("previous_month"),
        F.lead("month_start").over(in_time).alias("next_month"),
    )
    own = Window.partitionBy("customer_id").orderBy("month_start")
    followed = spent.select(
        "*",
        F.lag("month_start").over(own).alias("last_month"),
        F.lag("revenue").over(own).alias("last_revenue"),
        F.lead("month_start").over(own).alias("coming_month"),
    ).join(broadcast_if_bounded(months), "month_start")

    revenue, change = F.col("revenue"), F.col("revenue") - F.col("last_revenue")
    stayed = F.col("last_month").eqNullSafe(F.col("previous_month")) & F.col("last_month").isNotNull()
    gained = followed.select(
        "month_start",
        "revenue",
        F.when(F.col("last_month").isNull(), revenue).alias("new_revenue"),
        F.when(F.col("last_month").isNotNull() & ~stayed, revenue).alias("returned_revenue"),
        F.when(stayed & (change > 0), change).alias("increase"),
        F.when(stayed & (change < 0), change).alias("decrease"),
        F.lit(None).alias("lost_revenue"),
    )
    left = F.col("next_month").isNotNull() & ~F.col("coming_month").eqNullSafe(F.col("next_month"))
    lost = followed.where(left).select(
        F.col("next_month").alias("month_start"), *[F.lit(None).alias(name) for name in PARTS[:-1]], (-revenue).alias("lost_revenue")
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast(MONEY_SUM).alias(name) for name in PARTS]
    return gained.unionByName(lost).groupBy("month_start").agg(*sums).orderBy("month_start")
