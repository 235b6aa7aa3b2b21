"""Input schemas, readers and sinks."""

from volatix.sources.buckets import BucketedTable
from volatix.sources.csv_files import read_csv_rows, set_aside
from volatix.sources.readers import (
    HISTORY_TABLE,
    METRICS_TABLE,
    SNAPSHOT_TABLE,
    read_history,
    read_history_raw,
    read_metrics_sheet,
    read_snapshot,
    read_snapshot_raw,
)
from volatix.sources.sinks import write_csv, write_table

__all__ = [
    "BucketedTable",
    "HISTORY_TABLE",
    "METRICS_TABLE",
    "SNAPSHOT_TABLE",
    "read_csv_rows",
    "read_history",
    "read_history_raw",
    "read_metrics_sheet",
    "read_snapshot",
    "read_snapshot_raw",
    "set_aside",
    "write_csv",
    "write_table",
]
