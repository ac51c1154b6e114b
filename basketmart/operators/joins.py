"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is ever shipped whole to every executor.
BROADCAST_MAX_ROWS = 100_000

# Most products of which a key and one short value, such as the price, are shipped whole: about 300 MB when hashed.
BROADCAST_MAX_PRODUCTS = 4_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The proof reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; a large table is returned unmarked and
    joined by shuffle instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_products(products: DataFrame, max_products: int = BROADCAST_MAX_PRODUCTS) -> DataFrame:
    """Mark ``product_id`` with one short value for broadcast if bounded, so that order lines need no shuffle by product.

    Spark can't tell the size of a joined catalogue beforehand, so the products are
    counted.  A session that turns automatic broadcasts off gets none here either.
    """
    if products.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return products
    return broadcast_if_bounded(products, max_products)
