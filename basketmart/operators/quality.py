"""Data-quality checks on the mart and on the raw landing tables.

Each check returns its evidence rows.  ``qa_report`` turns them into one
verdict row per check; the scalar checks share a single pass over the fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmart.functions.columns import (
    dow_sunday_zero,
    half_up_2dp,
    ntz_micros,
    utc_date,
)
from basketmart.operators.joins import broadcast_if_bounded
from basketmart.operators.kpis import basket_sizes
from basketmart.schemas import FACT_COLUMNS

NULL_KEY_COLUMNS = ("order_id", "product_id", "customer_id", "order_date_id")
_DAY_MICROS = 86_400_000_000


def qa_grain(fact: DataFrame, keys: Sequence[str] = ("order_id", "product_id")) -> DataFrame:
    """Key combinations that occur more than once, most repeated first."""
    keys = list(keys)
    return (
        fact.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .orderBy(F.col("row_count").desc(), *[F.col(k).asc_nulls_last() for k in keys])
    )


def qa_null_rates(fact: DataFrame, columns: Sequence[str] = NULL_KEY_COLUMNS) -> DataFrame:
    """NULL count and percentage per key column, from one aggregate pass."""
    columns = list(columns)
    counts = fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    long = counts.unpivot("total_rows", columns, "column_name", "null_count")
    pct = half_up_2dp(F.col("null_count") * F.lit(100), "total_rows", precision=5)
    return long.select(
        "column_name",
        F.col("null_count").cast("long"),
        F.col("total_rows").cast("long"),
        pct.alias("null_pct"),
    )


def _orphans(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    # The fact is reduced to one row per key before the anti join, so the
    # dimension is probed once per distinct key, not once per fact row.
    per_key = fact.groupBy(fact_key).agg(F.count(F.lit(1)).alias("fact_rows"))
    keys = dim.select(F.col(dim_key).alias(fact_key)).distinct()
    return (
        per_key.join(keys, fact_key, "left_anti")
        .select(fact_key, "fact_rows")
        .orderBy(F.col("fact_rows").desc(), F.col(fact_key).asc_nulls_first())
    )


def qa_orphan_products(fact: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Fact product keys (NULL included) missing from the product dimension."""
    return _orphans(fact, "product_id", dim_product_df, "product_id")


def qa_orphan_customers(fact: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    """Fact customer keys (NULL included) missing from the customer dimension."""
    return _orphans(fact, "customer_id", dim_customer_df, "customer_id")


def qa_orphan_dates(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Fact date keys (NULL included) missing from the calendar."""
    return _orphans(fact, "order_date_id", broadcast_if_bounded(dim_date_df), "date_id")


def _inconsistent_revenue() -> F.Column:
    return (
        F.col("revenue").isNull()
        | F.col("unit_price").isNull()
        | (F.col("revenue") != F.col("quantity") * F.col("unit_price"))
    )


def qa_revenue_reconciliation(fact: DataFrame) -> DataFrame:
    """Rows whose revenue is missing or differs from quantity x unit price.

    A NULL quantity with both money columns set makes the comparison NULL and
    is not counted here; ``qa_report`` counts it under the quantity check
    instead.
    """
    return fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.coalesce(_inconsistent_revenue(), F.lit(False))).alias("inconsistent_rows"),
    )


def _suspicious_price() -> F.Column:
    return (
        F.col("unit_price").isNull()
        | (F.col("unit_price") <= 0)
        | F.col("revenue").isNull()
        | (F.col("revenue") <= 0)
    )


def qa_suspicious_prices(fact: DataFrame, limit: int = 100) -> DataFrame:
    """Up to ``limit`` rows with a missing or non-positive price or revenue.

    Sorted by every fact column ascending (NULL last), as a top-k.
    """
    return (
        fact.where(_suspicious_price())
        .select(FACT_COLUMNS)
        .orderBy(*[F.col(c).asc_nulls_last() for c in FACT_COLUMNS])
        .limit(limit)
    )


def qa_basket_distribution(fact: DataFrame) -> DataFrame:
    """Min, interpolated p50/p90/p99 and max of distinct products per order.

    ``percentile`` keeps a count per distinct basket size, which is small, so
    the exact global percentile needs no sort of the orders.
    """
    sizes = basket_sizes(fact)
    pct = F.percentile(F.col("items"), F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return sizes.agg(
        F.min("items").alias("min_items"),
        pct.alias("p"),
        F.max("items").alias("max_items"),
    ).select(
        F.col("min_items").cast("long"),
        F.col("p")[0].cast("double").alias("p50_items"),
        F.col("p")[1].cast("double").alias("p90_items"),
        F.col("p")[2].cast("double").alias("p99_items"),
        F.col("max_items").cast("long"),
    )


def _large_baskets(fact: DataFrame, threshold: int) -> DataFrame:
    return (
        basket_sizes(fact)
        .where(F.col("items") > threshold)
        .select("order_id", F.col("items").alias("items_per_order"))
    )


def qa_large_baskets(fact: DataFrame, threshold: int = 100, limit: int = 100) -> DataFrame:
    """Orders with more than ``threshold`` distinct products, largest first."""
    return (
        _large_baskets(fact, threshold)
        .orderBy(F.col("items_per_order").desc(), F.col("order_id").asc_nulls_last())
        .limit(limit)
    )


def qa_quantity(fact: DataFrame) -> DataFrame:
    """Min, max and mean of the non-NULL quantities."""
    return fact.agg(
        F.min("quantity").cast("int").alias("min_q"),
        F.max("quantity").cast("int").alias("max_q"),
        F.avg("quantity").cast("double").alias("avg_q"),
    )


def qa_missing_dates(fact: DataFrame) -> DataFrame:
    """All fact rows and those without a date key."""
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("order_date_id").isNull()).alias("missing_date_id"),
    )


def qa_date_range(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """First and last calendar date that has fact rows.

    The fact is first reduced to its distinct date keys, so only those meet
    the calendar.
    """
    keys = fact.select("order_date_id").where(F.col("order_date_id").isNotNull()).distinct()
    calendar = broadcast_if_bounded(dim_date_df.select(F.col("date_id").alias("order_date_id"), "date"))
    return keys.join(calendar, "order_date_id", "inner").agg(
        F.min("date").alias("first_order_date"), F.max("date").alias("last_order_date")
    )


def qa_report(
    fact: DataFrame,
    dim_product_df: DataFrame,
    dim_customer_df: DataFrame,
    dim_date_df: DataFrame,
    expected_range: tuple[dt.date, dt.date] | None = None,
    large_basket_threshold: int = 100,
    evidence: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """One verdict row per check: ``check_id``, ``violations``, ``status``.

    ``fact`` is read several times, so pass a stored table.  ``evidence`` may
    hold stored rows of the grain and orphan checks by name; they are counted
    instead of running these checks again.

    Status is ``pass`` at zero violations, otherwise ``warn`` for the two
    sampling checks (Q4b, Q5b) and ``fail`` for the rest; the basket
    distribution (Q5a) is always ``info``, as is the date range (Q7b) when no
    expected range is given.
    """
    spark = fact.sparkSession
    scalar = fact.agg(
        F.count_if(F.col("order_id").isNull()).alias("n1"),
        F.count_if(F.col("product_id").isNull()).alias("n2"),
        F.count_if(F.col("customer_id").isNull()).alias("n3"),
        F.count_if(F.col("order_date_id").isNull()).alias("n4"),
        F.count_if(F.coalesce(_inconsistent_revenue(), F.lit(False))).alias("q4a"),
        F.count_if(F.coalesce(_suspicious_price(), F.lit(False))).alias("q4b"),
        F.count_if(F.col("quantity").isNull() | (F.col("quantity") != 1)).alias("q6"),
    )
    scalar_rows = scalar.select(
        F.expr(
            "stack(5, 'Q2', n1 + n2 + n3 + n4, 'Q4a', q4a, 'Q4b', q4b, 'Q6', q6, 'Q7a', n4)"
        ).alias("check_id", "violations")
    )
    if evidence is None:
        evidence = {
            "qa_grain": qa_grain(fact),
            "qa_orphan_products": qa_orphan_products(fact, dim_product_df),
            "qa_orphan_customers": qa_orphan_customers(fact, dim_customer_df),
            "qa_orphan_dates": qa_orphan_dates(fact, dim_date_df),
        }
    counted = [
        ("Q1", evidence["qa_grain"]),
        ("Q3a", evidence["qa_orphan_products"]),
        ("Q3b", evidence["qa_orphan_customers"]),
        ("Q3c", evidence["qa_orphan_dates"]),
        ("Q5b", _large_baskets(fact, large_basket_threshold)),
    ]
    grouped_rows = [
        found.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(check).alias("check_id"), "violations")
        for check, found in counted
    ]
    q5a = spark.range(1).select(F.lit("Q5a").alias("check_id"), F.lit(None).cast("long").alias("violations"))
    if expected_range is None:
        q7b = spark.range(1).select(F.lit("Q7b").alias("check_id"), F.lit(None).cast("long").alias("violations"))
    else:
        low, high = expected_range

        def outside(c: str) -> F.Column:
            out_of_range = (F.col(c) < F.lit(low)) | (F.col(c) > F.lit(high))
            return F.when(F.col(c).isNotNull() & out_of_range, 1).otherwise(0)

        q7b = qa_date_range(fact, dim_date_df).select(
            F.lit("Q7b").alias("check_id"),
            (outside("first_order_date") + outside("last_order_date")).cast("long").alias("violations"),
        )
    return verdicts(reduce(DataFrame.unionByName, [scalar_rows, *grouped_rows, q5a, q7b]))


def verdicts(rows: DataFrame) -> DataFrame:
    """Add the ``status`` to ``check_id, violations`` rows and put them in the order of the checks."""
    warn_checks = F.col("check_id").isin("Q4b", "Q5b")
    status = (
        F.when(F.col("check_id") == "Q5a", F.lit("info"))
        .when(F.col("violations").isNull(), F.lit("info"))
        .when(F.col("violations") == 0, F.lit("pass"))
        .when(warn_checks, F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    order = F.array_position(
        F.array(*[F.lit(c) for c in ("Q1", "Q2", "Q3a", "Q3b", "Q3c", "Q4a", "Q4b", "Q5a", "Q5b", "Q6", "Q7a", "Q7b")]),
        F.col("check_id"),
    )
    return (
        rows.select("check_id", F.col("violations").cast("long"), status.alias("status"))
        .orderBy(order)
    )


# --- checks on the raw landing tables -------------------------------------


def qa_orphan_lines(shop_orders: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Basket lines whose order has no header at all, per order."""
    headers = shop_orders.select("order_id").distinct()
    return (
        basket_lines.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("line_rows"), F.min("ingested_at").alias("first_ingested_at"))
        .join(headers, "order_id", "left_anti")
    )


def qa_orders_without_lines(headers: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Current headers that no basket line refers to."""
    return headers.join(basket_lines.select("order_id").distinct(), "order_id", "left_anti").select(
        "order_id", "user_id", "order_number"
    )


def _duplicate_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    # Copies are counted per distinct row, then per key, then in total, so the
    # table is read and shuffled on all its columns once.
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    total = F.coalesce(F.sum("copies"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.sum("versions"), F.lit(0)).cast("long")
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        total.alias("total_rows"),
        distinct.alias("distinct_rows"),
        (total - distinct).alias("repeated_rows"),
        F.count_if(F.col("versions") > 1).alias("repeated_keys"),
    )


def qa_duplicate_raw_rows(shop_orders: DataFrame, basket_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Repeated rows and repeated first-column keys in the three growing tables."""
    return reduce(
        DataFrame.unionByName,
        [
            _duplicate_profile(shop_orders, "shop_orders", "order_id"),
            _duplicate_profile(basket_lines, "basket_lines", "order_id"),
            _duplicate_profile(products, "products", "product_id"),
        ],
    )


def qa_late_arrivals(shop_orders: DataFrame, basket_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per UTC landing day: headers and lines landing more than 24 hours after the order.

    ``order_ts`` is read as UTC.  Lines are compared with their current
    header; rows with no header or no placement time count only in totals.
    """
    late_after = F.lit(_DAY_MICROS)
    landed_micros = F.unix_micros("ingested_at")
    header_rows = shop_orders.select(
        utc_date("ingested_at").alias("landing_date"),
        F.coalesce(landed_micros - ntz_micros("order_ts") > late_after, F.lit(False)).alias("late"),
    ).groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("header_rows"), F.count_if("late").alias("late_header_rows")
    )
    placed = headers.select("order_id", ntz_micros("order_ts").alias("placed_micros"))
    # Lines of one order landing in one batch share their landing time, so
    # they are counted together before meeting the headers.
    landed_lines = basket_lines.groupBy("order_id", "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    line_rows = (
        landed_lines.join(placed, "order_id", "left")
        .select(
            utc_date("ingested_at").alias("landing_date"),
            "n",
            F.coalesce(landed_micros - F.col("placed_micros") > late_after, F.lit(False)).alias("late"),
        )
        .groupBy("landing_date")
        .agg(
            F.sum("n").cast("long").alias("line_rows"),
            F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).cast("long").alias("late_line_rows"),
        )
    )
    zero = F.lit(0).cast("long")
    return (
        header_rows.join(line_rows, "landing_date", "full_outer")
        .select(
            "landing_date",
            F.coalesce("header_rows", zero).alias("header_rows"),
            F.coalesce("late_header_rows", zero).alias("late_header_rows"),
            F.coalesce("line_rows", zero).alias("line_rows"),
            F.coalesce("late_line_rows", zero).alias("late_line_rows"),
        )
        .orderBy("landing_date")
    )


def qa_header_consistency(headers: DataFrame) -> DataFrame:
    """Current headers whose weekday or hour disagrees with their placement time."""
    expected_dow = dow_sunday_zero(F.col("order_ts")).cast("int")
    expected_hour = F.hour(F.col("order_ts")).cast("int")
    return (
        headers.where(F.col("order_ts").isNotNull())
        .select(
            "order_id",
            "order_dow",
            "order_hour_of_day",
            expected_dow.alias("expected_dow"),
            expected_hour.alias("expected_hour"),
        )
        .where(
            ~F.col("order_dow").eqNullSafe(F.col("expected_dow"))
            | ~F.col("order_hour_of_day").eqNullSafe(F.col("expected_hour"))
        )
    )


def qa_catalogue_names(products: DataFrame) -> DataFrame:
    """Product names that collide once case and edge white space are ignored.

    One row per normalised name that is empty or shared by two or more
    products, plus one row for NULL names if any.
    """
    catalogue = products.select("product_id", "product_name").distinct()
    normalized = F.lower(F.regexp_replace("product_name", r"^\s+|\s+$", ""))
    grouped = catalogue.groupBy(normalized.alias("normalized_name")).agg(
        F.countDistinct("product_id").alias("product_count"),
        (
            F.countDistinct("product_name")
            + F.max(F.when(F.col("product_name").isNull(), 1).otherwise(0))
        ).cast("long").alias("spellings"),
    )
    return grouped.where(
        F.col("normalized_name").isNull() | (F.col("normalized_name") == "") | (F.col("product_count") >= 2)
    ).orderBy(F.col("normalized_name").asc_nulls_first())


def qa_reorder_flag_consistency(fact: DataFrame) -> DataFrame:
    """Does the source's ``reordered`` flag agree with each customer's own history?

    A line is a repeat purchase by history when the same customer bought the
    same product in an order with a lower ``order_number``.  Lines with a
    NULL customer, product, order number or flag are not checked.  One row:
    lines checked, lines flagged by the source, lines that are repeats by
    history, ``false_reorders`` (flagged but the first purchase) and
    ``missed_reorders`` (a repeat the source did not flag).

    The first purchase is a window minimum per (customer, product) pair, so
    neither a hot product nor a hot customer concentrates work in one task.
    """
    purchases = fact.where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("order_number").isNotNull()
    ).select("customer_id", "product_id", "order_number", "reordered")
    # Every purchase is history, whether or not the source flagged it.
    first = F.min("order_number").over(Window.partitionBy("customer_id", "product_id"))
    checked = purchases.withColumn("first_number", first).where(F.col("reordered").isNotNull())
    judged = checked.select(
        (F.col("reordered") == 1).alias("flagged"),
        (F.col("order_number") > F.col("first_number")).alias("repeat"),
    )
    return judged.agg(
        F.count(F.lit(1)).alias("lines_checked"),
        F.count_if("flagged").alias("source_reordered"),
        F.count_if("repeat").alias("history_reordered"),
        F.count_if(F.col("flagged") & ~F.col("repeat")).alias("false_reorders"),
        F.count_if(~F.col("flagged") & F.col("repeat")).alias("missed_reorders"),
    )
