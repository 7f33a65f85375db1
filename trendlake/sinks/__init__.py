"""Sinks: partition-replacing Parquet writes, catalog tables, keyed merges and audit logs."""

from trendlake.sinks.files import (
    append_rows,
    conform_to_schema,
    merge_by_key,
    read_or_empty,
    register_partitioned_table,
    replace_snapshots,
)

__all__ = [
    "append_rows", "conform_to_schema", "merge_by_key", "read_or_empty",
    "register_partitioned_table", "replace_snapshots",
]
