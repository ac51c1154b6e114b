"""Which products share baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_products(stg: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Distinct ``order_id, product_id`` pairs of known products."""
    known = dim_product_df.select("product_id").distinct()
    return stg.select("order_id", "product_id").distinct().join(known, "product_id", "left_semi")


def products_bought_together(baskets: DataFrame, min_orders: int = 20) -> DataFrame:
    """Ordered product pairs that share at least ``min_orders`` baskets.

    ``baskets`` holds distinct pairs and is read several times, so pass a
    stored table.  ``confidence`` is the share of baskets with ``product_id``
    that also hold ``other_product_id``; ``lift`` divides it by the share
    among all baskets.

    A pair can't be more frequent than either product, so products in fewer
    than ``min_orders`` baskets leave before pairs are formed; this loses no
    result.  Each pair is formed once, counted within its task before the
    shuffle, and mirrored after counting.
    """
    total = baskets.select("order_id").distinct().count()
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = sizes.where(F.col("orders") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    low = kept.select("order_id", F.col("product_id").alias("low"))
    high = kept.select("order_id", F.col("product_id").alias("high"))
    pairs = (
        low.join(high, (low["order_id"] == high["order_id"]) & (F.col("low") < F.col("high")))
        .groupBy("low", "high")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
        .join(frequent.select(F.col("product_id").alias("low"), F.col("orders").alias("low_orders")), "low")
        .join(frequent.select(F.col("product_id").alias("high"), F.col("orders").alias("high_orders")), "high")
    )
    both_ways = F.explode(
        F.array(
            F.struct(F.col("low").alias("product_id"), F.col("high").alias("other"), F.col("low_orders").alias("n")),
            F.struct(F.col("high").alias("product_id"), F.col("low").alias("other"), F.col("high_orders").alias("n")),
        )
    )
    together = F.col("orders_together").cast("double")
    by_chance = F.col("low_orders").cast("double") * F.col("high_orders")
    return pairs.select("orders_together", (together * total / by_chance).alias("lift"), both_ways.alias("side")).select(
        "side.product_id",
        F.col("side.other").alias("other_product_id"),
        "orders_together",
        (together / F.col("side.n")).alias("confidence"),
        "lift",
    )
