"""Current order headers: one row per order, the latest landed copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmart.schemas import SHOP_ORDERS

HEADER_COLUMNS = [f.name for f in SHOP_ORDERS.fields]


def latest_by_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version``.

    Rows that share key and version must be identical copies, so taking each
    column from a row with the greatest version gives one whole row.  One
    ``max_by`` per column keeps fixed-width aggregation buffers, so Spark
    plans a hash aggregate with map-side partial aggregation: repeated copies
    of a key never travel twice and no sort is needed.
    """
    others = [c for c in df.columns if c not in (key, version)]
    return df.groupBy(key).agg(
        *[F.max_by(F.col(c), F.col(version)).alias(c) for c in others],
        F.max(version).alias(version),
    ).select(df.columns)


def current_order_headers(shop_orders: DataFrame) -> DataFrame:
    """Reduce landed header copies to the current version of each order.

    Exact repeats collapse and a later corrected copy (greater
    ``ingested_at``) replaces the earlier one; every column is carried as is.
    """
    return latest_by_key(shop_orders.select(HEADER_COLUMNS), "order_id", "ingested_at").select(
        HEADER_COLUMNS
    )


def merge_headers(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of landed copies into stored current headers.

    The newer ``ingested_at`` wins and an older copy never replaces a newer
    one, so merging batches in any order, or one batch twice, gives the same
    result as one pass over everything.
    """
    return current_order_headers(stored.select(HEADER_COLUMNS).unionByName(batch.select(HEADER_COLUMNS)))
