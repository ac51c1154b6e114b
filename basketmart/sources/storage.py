"""Stored tables and views: the raw, stg and mart layers of a warehouse.

A warehouse is a folder on shared storage.  Each layer is a catalog namespace
whose tables are Parquet folders at ``<root>/<layer>/<table>``.  Writes replace
the whole table, so a rerun never appends a second copy, and Spark's output
committer publishes a table's files only when its write job succeeds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmart.session import read_parquet_if_written

LAYERS = ("raw", "stg", "mart")


class Warehouse:
    """Folder-backed layers registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_layers(self, layers: Iterable[str] = LAYERS) -> None:
        """Create each layer's namespace if it is missing."""
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")

    def save(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite") -> DataFrame:
        """Write ``df`` as ``layer.name`` and return the stored table.

        ``mode='overwrite'`` replaces the table (a rerun never duplicates
        rows); ``mode='errorifexists'`` refuses to replace an existing one.
        """
        self.ensure_layers([layer])
        df.write.mode(mode).parquet(self.path(layer, name))
        self._register(layer, name)
        return self.read(layer, name)

    def save_partitions(self, df: DataFrame, layer: str, name: str, column: str) -> DataFrame:
        """Replace the partitions of ``layer.name`` whose ``column`` values ``df`` holds; the others stay as they are."""
        self.ensure_layers([layer])
        writer = df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(column).parquet(self.path(layer, name))
        return self.read(layer, name)

    @staticmethod
    def _qualified(layer: str, name: str) -> str:
        return f"`{layer}`.`{name}`"

    def _register(self, layer: str, name: str) -> None:
        qualified = self._qualified(layer, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{self.path(layer, name)}'")
        self.spark.sql(f"REFRESH TABLE {qualified}")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def save_view(self, layer: str, name: str, table: str, columns: Sequence[str]) -> DataFrame:
        """Create or replace the lasting view ``layer.name`` over the stored ``layer.table``.

        Every session on the same catalogue can read it by name, and it shows
        whatever the table holds at that time.  A session that has read the
        table before it was replaced runs ``REFRESH TABLE`` first, as for any
        stored table.
        """
        view = self._qualified(layer, name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(columns)} FROM {self._qualified(layer, table)}"
        )
        return self.spark.table(view)

    def exists(self, layer: str, name: str) -> bool:
        return read_parquet_if_written(self.spark, self.path(layer, name)) is not None


def materialize_table(
    warehouse: Warehouse, df: DataFrame, layer: str, name: str, mode: str = "errorifexists"
) -> DataFrame:
    """Create the layer if missing and save a snapshot of ``df`` as ``layer.name``."""
    return warehouse.save(df, layer, name, mode=mode)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register (or replace) ``df`` as a named view for SQL users and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class PrimaryKeyViolation(ValueError):
    """A declared key holds a NULL or a repeated value."""


def enforce_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged if ``keys`` are non-NULL and unique, else raise.

    The check is one grouped count; only the existence of a bad group is
    fetched, never the table itself.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    offending = df.groupBy(*keys).count().where(any_null | (F.col("count") > 1))
    if not offending.isEmpty():
        raise PrimaryKeyViolation(f"primary key ({', '.join(keys)}) has NULL or repeated values")
    return df
