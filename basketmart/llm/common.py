"""Reading corpus tables and moving text between Spark and numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns the text operators read, whatever else the table holds."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null text is empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def strings(column: pa.Array) -> list[str]:
    """The column's texts; a null text is empty."""
    return [value or "" for value in column.to_pylist()]


def arrow_batch(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, field.type) for c, field in zip(columns, schema)],
        schema=schema,
    )


def slices_by_size(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Cut a list of sized items into runs of at most ``limit``; a larger item is a run of its own."""
    start, total, stop = 0, 0, 0
    for stop, size in enumerate(sizes):
        if stop > start and total + size > limit:
            yield slice(start, stop)
            start, total = stop, 0
        total += size
        stop += 1
    if stop > start:
        yield slice(start, stop)
