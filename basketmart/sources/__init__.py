"""Sources and sinks: landed tables, CSV exports, the warehouse layers."""

from basketmart.sources.storage import (
    PrimaryKeyViolation,
    Warehouse,
    enforce_primary_key,
    materialize_table,
    publish_view,
)
from basketmart.sources.tables import RawTables, read_raw_table, read_raw_tables

__all__ = [
    "PrimaryKeyViolation",
    "RawTables",
    "Warehouse",
    "enforce_primary_key",
    "materialize_table",
    "publish_view",
    "read_raw_table",
    "read_raw_tables",
]
