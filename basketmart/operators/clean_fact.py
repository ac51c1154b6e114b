"""Split the fact into rows that pass every key and price check and rows set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmart.operators.joins import broadcast_if_bounded, broadcast_products
from basketmart.schemas import FACT_COLUMNS


def checked_fact(fact: DataFrame, dim_product_df: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Every fact row with ``reason``: the first check it fails, NULL if it passes all.

    ``fact`` also carries ``line_ingested_at``.  Reasons, in order: ``null_key``,
    ``unknown_product``, ``unknown_date``, ``unpriced`` and ``repeated``.  Of
    rows that share order and product, the one that landed last passes; ties
    go to the greatest cart position, then the greatest reordered flag.

    Both joins and all reasons but the last depend only on the order and the
    product, so a repeated pair is judged as a whole.
    """
    products = dim_product_df.select("product_id").distinct().withColumn("_product", F.lit(True))
    days = dim_date_df.select(F.col("date_id").alias("order_date_id"), F.lit(True).alias("_day"))
    latest_first = Window.partitionBy("order_id", "product_id").orderBy(
        F.col("line_ingested_at").desc_nulls_last(),
        F.col("add_to_cart_order").desc_nulls_last(),
        F.col("reordered").desc_nulls_last(),
    )
    null_key = F.col("product_id").isNull() | F.col("customer_id").isNull() | F.col("order_date_id").isNull()
    reason = (
        F.when(null_key, "null_key")
        .when(F.col("_product").isNull(), "unknown_product")
        .when(F.col("_day").isNull(), "unknown_date")
        .when(F.col("unit_price").isNull(), "unpriced")
        .when(F.col("_copy") > 1, "repeated")
    )
    return (
        fact.join(broadcast_products(products), "product_id", "left")
        .join(broadcast_if_bounded(days), "order_date_id", "left")
        .withColumn("_copy", F.row_number().over(latest_first))
        .select(*FACT_COLUMNS, reason.alias("reason"))
    )
