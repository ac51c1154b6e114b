"""Dimensions of the star schema: calendar, product and customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmart.functions.columns import CALENDAR_START, LAST_DATE, dow_sunday_zero, synthetic_date
from basketmart.operators.joins import broadcast_if_bounded

# The calendar always reaches at least this day.
CALENDAR_MIN_END = dt.date(2016, 12, 31)


def calendar_end(
    shop_orders: DataFrame,
    start: dt.date = CALENDAR_START,
    min_end: dt.date = CALENDAR_MIN_END,
) -> dt.date:
    """Last calendar day: the later of ``min_end`` and the latest order date.

    An order maps to the date of its placement time and, in synthetic mode, to
    day ``order_number`` of the calendar; both are covered.  Days after the last
    one that a date can hold are ignored, so a damaged order number can't stop a
    build.  This is one column-pruned aggregate over the headers; only a single
    row comes back.
    """
    placed = F.to_date("order_ts")
    row = shop_orders.agg(
        F.max(F.when(placed <= F.lit(LAST_DATE), placed)).alias("by_ts"),
        F.max(synthetic_date("order_number", start)).alias("by_number"),
    ).first()
    return max([min_end, *[day for day in row if day is not None]])


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_MIN_END) -> DataFrame:
    """Gap-free daily calendar from ``start`` to ``end``; ``date_id`` 1 is ``start``.

    Generated with ``spark.range``, so it needs no input scan, and its size is
    known before it is ever broadcast.
    """
    days = (end - start).days + 1
    if days < 1:
        raise ValueError(f"calendar end {end} is before its start {start}")
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(days, numPartitions=1)
        .select((F.col("id") + 1).cast("int").alias("date_id"), d.alias("date"))
        .select(
            "date_id",
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"),
            dow_sunday_zero("date").cast("int").alias("dow"),
            F.date_format("date", "yyyy-MM-dd").alias("date_iso"),
        )
    )


# Columns of the two calendar views, shared by the DataFrames and the stored views.
MONTH_VIEW_COLUMNS = (
    "date_id",
    "date",
    "CAST(trunc(date, 'month') AS DATE) AS month_start",
    "date_format(date, 'yyyy-MM') AS month_yyyy_mm",
)
WEEK_VIEW_COLUMNS = (
    "date_id",
    "date",
    "CAST(trunc(date, 'week') AS DATE) AS week_start",
    "concat(extract(YEAROFWEEK FROM date), '-', lpad(weekofyear(date), 2, '0')) AS iso_year_week",
)


def calendar_month_view(dim_date_df: DataFrame) -> DataFrame:
    """Month bucket and ``YYYY-MM`` label for every calendar day."""
    return dim_date_df.selectExpr(*MONTH_VIEW_COLUMNS)


def calendar_week_view(dim_date_df: DataFrame) -> DataFrame:
    """Monday week bucket and ISO year-week label for every calendar day."""
    return dim_date_df.selectExpr(*WEEK_VIEW_COLUMNS)


def dim_product(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per product with its aisle and department names.

    Identical repeated catalogue rows count once.  A product whose aisle or
    department is NULL or unknown drops out (inner joins).  The two lookups are
    fixed-size and broadcast after a size check; the catalogue itself is never
    shuffled for these joins.
    """
    catalogue = products.select("product_id", "product_name", "aisle_id", "department_id").distinct()
    return (
        catalogue.join(broadcast_if_bounded(aisles.select("aisle_id", "aisle")), "aisle_id", "inner")
        .join(
            broadcast_if_bounded(departments.select("department_id", "department")),
            "department_id",
            "inner",
        )
        .select("product_id", "product_name", "aisle_id", "aisle", "department_id", "department")
    )


def dim_customer(headers: DataFrame) -> DataFrame:
    """One row per customer from the current order headers.

    ``headers`` holds one row per order (the current headers), so counting
    rows per customer counts distinct orders.  Orders without basket lines are
    included; headers with a NULL customer are left out.
    """
    return (
        headers.where(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("customer_id"))
        .agg(
            F.count("order_id").alias("total_orders"),
            F.min("order_number").alias("first_order_number"),
            F.max("order_number").alias("last_order_number"),
            F.max("days_since_prior_order").alias("max_days_since_prior"),
        )
    )


def validate_catalogue(
    products: DataFrame, aisles: DataFrame, departments: DataFrame, base_prices: DataFrame
) -> DataFrame:
    """Catalogue rows that drop out of ``dim_product`` or stay unpriced, with a reason.

    The reason is the first that applies of ``unknown_aisle``,
    ``unknown_department`` and ``unpriced_department``.
    """
    catalogue = products.select("product_id", "aisle_id", "department_id").distinct()
    known_aisles = aisles.select("aisle_id", F.lit(True).alias("_aisle_ok"))
    known_departments = departments.select("department_id", F.lit(True).alias("_dept_ok"))
    priced = base_prices.select("department_id", F.lit(True).alias("_priced"))
    checked = (
        catalogue.join(broadcast_if_bounded(known_aisles), "aisle_id", "left")
        .join(broadcast_if_bounded(known_departments), "department_id", "left")
        .join(broadcast_if_bounded(priced), "department_id", "left")
    )
    reason = (
        F.when(F.col("_aisle_ok").isNull(), F.lit("unknown_aisle"))
        .when(F.col("_dept_ok").isNull(), F.lit("unknown_department"))
        .when(F.col("_priced").isNull(), F.lit("unpriced_department"))
    )
    return (
        checked.select("product_id", "aisle_id", "department_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def customer_recency(headers: DataFrame, calendar_end_date: dt.date, bucket_days: int = 30) -> DataFrame:
    """Days from each customer's last order to the end of the calendar, also in buckets.

    ``headers`` holds the current order headers, those without basket lines
    included.  A bucket is named by its first day: 0, 30, 60 and so on.  A
    customer without any placement time keeps a row with NULLs.
    """
    order_date = F.to_date(F.col("order_ts").cast("timestamp_ntz"))
    last = headers.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("customer_id"))
    days = F.date_diff(F.lit(calendar_end_date), "last_order_date")
    return last.agg(F.max(order_date).alias("last_order_date")).select(
        "customer_id",
        "last_order_date",
        days.alias("days_since_last_order"),
        (days - days % bucket_days).cast("int").alias("recency_bucket"),
    )
