"""Raw source tables: the six landed inputs of the mart."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketmart.schemas import RAW_SCHEMAS

RAW_TABLE_NAMES = tuple(RAW_SCHEMAS)


@dataclass(frozen=True)
class RawTables:
    """The landed source tables, typed as declared in ``basketmart.schemas``."""

    shop_orders: DataFrame
    basket_lines: DataFrame
    products: DataFrame
    aisles: DataFrame
    departments: DataFrame
    base_prices: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **tables: DataFrame) -> "RawTables":
        return replace(self, **tables)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to their declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed table stored as Parquet at ``<source_dir>/<name>.parquet``."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return conform(df, RAW_SCHEMAS[name])


def read_raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    """All six landed tables from a folder of Parquet files."""
    return RawTables(**{name: read_raw_table(spark, source_dir, name) for name in RAW_TABLE_NAMES})
