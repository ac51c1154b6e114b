"""Behavioural views: when customers order, how often, and what they re-buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmart.functions.columns import attach_one_row, ratio


def orders_by_dow_hour(headers: DataFrame) -> DataFrame:
    """Orders and distinct customers per (weekday, hour) of the current headers."""
    return (
        headers.groupBy("order_dow", "order_hour_of_day")
        .agg(F.countDistinct("order_id").alias("orders"), F.countDistinct("user_id").alias("customers"))
        .orderBy("order_dow", "order_hour_of_day")
    )


def customer_order_cadence(headers: DataFrame) -> DataFrame:
    """Distribution of ``days_since_prior_order`` over the current headers.

    NULL (first orders, missing values) is one row; 30 means "30 or more".
    The total for the share is summed over the few counted values, so the
    headers are reduced once.
    """
    counted = headers.groupBy("days_since_prior_order").agg(F.count(F.lit(1)).alias("orders"))
    total = counted.agg(F.sum("orders").alias("_total"))
    return (
        attach_one_row(counted, total)
        .select("days_since_prior_order", "orders", ratio("orders", "_total").alias("share"))
        .orderBy(F.col("days_since_prior_order").asc_nulls_first())
    )


def _reorder_counts(df: DataFrame) -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count("reordered").alias("flagged_lines"),
        F.count_if(F.col("reordered") == 1).alias("reordered_lines"),
    ]


def _with_rate(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        key,
        "lines",
        "flagged_lines",
        "reordered_lines",
        ratio("reordered_lines", "flagged_lines").alias("reorder_rate"),
    )


def product_reorder_rate(fact: DataFrame) -> DataFrame:
    """Per non-NULL product (orphans included): lines, flagged and reordered lines, rate."""
    per_product = (
        fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(*_reorder_counts(fact))
    )
    return _with_rate(per_product, "product_id")


def reorder_rate_by_department(fact: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Share of repeat purchases per department (as stored).

    Counts are taken per product first and then summed per department, so the
    join sees one row per product.
    """
    per_product = (
        fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(*_reorder_counts(fact))
    )
    per_department = (
        per_product.join(dim_product_df.select("product_id", "department"), "product_id", "inner")
        .groupBy("department")
        .agg(
            F.sum("lines").cast("long").alias("lines"),
            F.sum("flagged_lines").cast("long").alias("flagged_lines"),
            F.sum("reordered_lines").cast("long").alias("reordered_lines"),
        )
    )
    return _with_rate(per_department, "department").orderBy("department")
