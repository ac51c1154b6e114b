"""Sketch-based KPIs: bounded error, bounded memory, one pass.

The sketches are Spark built-ins (HyperLogLog, Greenwald-Khanna quantiles,
frequent items).  Each is a mergeable aggregation buffer, so tasks build
partial sketches and only the sketches cross the network.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmart.functions.columns import week_start
from basketmart.operators.kpis import basket_sizes, dated_fact

# HyperLogLog with 2^14 buckets: relative standard error about 0.8 %, so a
# 5 % bound is more than six standard errors away.
HLL_LG_K = 14
# Greenwald-Khanna accuracy: rank error at most 1 / 10000 of the orders.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch: counters kept (at least).  The estimate error is a
# small multiple of N / HEAVY_TRACKED, far below 0.001 N.
HEAVY_TRACKED = 20_000


def _hll_estimate(sketch: F.Column) -> F.Column:
    return F.round(F.hll_sketch_estimate(sketch)).cast("long")


def approx_weekly_active_customers(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Weekly distinct customers estimated with a HyperLogLog sketch per week."""
    return (
        dated_fact(fact, dim_date_df, "customer_id")
        .groupBy(week_start("date").alias("week_start"))
        .agg(_hll_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).alias("approx_active_customers"))
        .orderBy("week_start")
    )


def approx_distinct_customers_by_department(fact: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Distinct customers per department, estimated by merging per-product sketches.

    A sketch is built per product (map-side, so a hot product is reduced to
    one sketch per task), joined to the product dimension one row per product,
    and the sketches are unioned per department.
    """
    per_product = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sketch"))
    )
    return (
        per_product.join(dim_product_df.select("product_id", "department"), "product_id", "inner")
        .groupBy("department")
        .agg(_hll_estimate(F.hll_union_agg("sketch")).alias("approx_customers"))
        .orderBy("department")
    )


def approx_basket_percentiles(fact: DataFrame) -> DataFrame:
    """Basket-size p50, p90, p99 within a rank error of 1/10000; exact min and max."""
    pct = F.percentile_approx("items", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        basket_sizes(fact)
        .agg(F.min("items").alias("min_items"), pct.alias("p"), F.max("items").alias("max_items"))
        .select(
            F.col("min_items").cast("long"),
            F.col("p")[0].cast("long").alias("p50_items"),
            F.col("p")[1].cast("long").alias("p90_items"),
            F.col("p")[2].cast("long").alias("p99_items"),
            F.col("max_items").cast("long"),
        )
    )


def approx_heavy_products(basket_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products in at least ``share`` of all basket lines, from one pass.

    One aggregate computes the line count N and a frequent-items sketch of
    ``product_id``; items whose estimated count reaches ``share * N`` are
    reported.  With the sketch error far below 0.001 N, every product at
    1.1 % is found and none below 0.9 % is.
    """
    # At most 1 / (0.9 share) products can hold 0.9 share of the lines, so
    # reporting that many items never leaves out a product that qualifies.
    reported = math.floor(1 / (0.9 * share)) + 1
    tracked = max(HEAVY_TRACKED, 10 * reported)
    sketch = F.expr(f"approx_top_k(product_id, {reported}, {tracked})")
    summary = basket_lines.agg(F.count(F.lit(1)).alias("n"), sketch.alias("top"))
    items = summary.select("n", F.explode("top").alias("item"))
    fields = items.select(
        "n",
        F.col("item").getField(items.schema["item"].dataType.fieldNames()[0]).alias("product_id"),
        F.col("item").getField(items.schema["item"].dataType.fieldNames()[1]).alias("approx_lines"),
    )
    return (
        fields.where(F.col("product_id").isNotNull() & (F.col("approx_lines") >= F.lit(share) * F.col("n")))
        .select(F.col("product_id").cast("long"), F.col("approx_lines").cast("long"))
        .orderBy(F.col("approx_lines").desc(), "product_id")
    )
