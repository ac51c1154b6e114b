"""Carry a changed catalogue and price list into a stored mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmart.operators.dimensions import dim_product
from basketmart.operators.facts import fact_orders, product_unit_prices
from basketmart.sources.storage import Warehouse
from basketmart.sources.tables import RawTables

REVENUE = "decimal(28,4)"


def price_changes(fact: DataFrame, unit_prices: DataFrame) -> DataFrame:
    """Products whose price in ``fact`` differs from ``unit_prices``, and what that does to their revenue.

    A product that gains or loses its price is one of them; a missing price counts as no
    revenue.  The fact is reduced to one row per product before it meets the prices.
    """
    per_product = fact.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max("unit_price").alias("old_unit_price"),
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("quantity").alias("_quantity"),
        F.coalesce(F.sum("revenue").cast(REVENUE), F.lit(0)).alias("_old_revenue"),
    )
    new = unit_prices.select("product_id", F.col("unit_price").alias("new_unit_price"))
    new_revenue = F.coalesce((F.col("_quantity").cast("decimal(9,0)") * F.col("new_unit_price")).cast(REVENUE), F.lit(0))
    return (
        per_product.join(new, "product_id", "left")
        .where("NOT old_unit_price <=> new_unit_price")
        .select(
            "product_id",
            "old_unit_price",
            "new_unit_price",
            "fact_rows",
            (new_revenue - F.col("_old_revenue")).cast("decimal(29,4)").alias("revenue_change"),
        )
    )


def apply_catalogue(catalogue: RawTables, warehouse: Warehouse) -> DataFrame:
    """Replace the stored ``dim_product`` and reprice the stored fact; return the price changes.

    Of ``catalogue`` only products, aisles, departments and base prices are read.  The
    changes are stored as ``mart.price_changes`` before the fact is replaced.  The fact is
    built from the stored staged lines, never from itself, so a run that stopped at any point can be
    started again; the same catalogue again changes nothing.
    """
    products = warehouse.save(dim_product(catalogue.products, catalogue.aisles, catalogue.departments), "mart", "dim_product")
    prices = product_unit_prices(products, catalogue.base_prices)
    if warehouse.exists("mart", "fact_orders"):
        warehouse.save(price_changes(warehouse.read("mart", "fact_orders"), prices), "mart", "price_changes")
    warehouse.save(fact_orders(warehouse.read("stg", "stg_order_lines"), prices), "mart", "fact_orders")
    return warehouse.read("mart", "price_changes")
