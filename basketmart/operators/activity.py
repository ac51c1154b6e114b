"""Active customers per day, week and month from one exact bitmap per day.

A day's customers are bits: one bitmap for every block of 32,768 customer ids.
Days merge into weeks and months by a bitwise or, so no period counts the fact
again, and a stored day stays as it is when later days arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmart.functions.columns import month_start, week_start
from basketmart.operators.joins import broadcast_if_bounded

PERIODS = {"day": lambda date: F.col(date), "week": week_start, "month": month_start}


def customer_days(fact: DataFrame) -> DataFrame:
    """``order_date_id, block, customers``: the customers of each day with fact rows, as bitmaps.

    A task reduces its rows to bitmaps before the shuffle, so a busy day or customer
    never travels as rows.  Rows without a customer keep their day, with no bits.
    """
    return (
        fact.where(F.col("order_date_id").isNotNull())
        .groupBy("order_date_id", F.bitmap_bucket_number("customer_id").alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("customers"))
    )


def active_customers(days: DataFrame, dim_date_df: DataFrame, period: str) -> DataFrame:
    """``period_start, active_customers``: distinct customers per ``day``, ``week`` (from Monday) or ``month``."""
    calendar = dim_date_df.select(F.col("date_id").alias("order_date_id"), PERIODS[period]("date").alias("period_start"))
    merged = (
        days.join(broadcast_if_bounded(calendar), "order_date_id")
        .groupBy("period_start", "block")
        .agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("customers"))
    )
    return merged.groupBy("period_start").agg(F.sum("customers").alias("active_customers"))


def active_customers_by_period(days: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Daily, weekly and monthly active customers in one table: ``period, period_start, active_customers``."""
    found = [active_customers(days, dim_date_df, period).select(F.lit(period).alias("period"), "*") for period in PERIODS]
    return reduce(DataFrame.unionAll, found).orderBy("period", "period_start")
