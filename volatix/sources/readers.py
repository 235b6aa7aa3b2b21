"""Readers of the raw inputs, with the cleaning every job relies on.

* doubles: NaN becomes null
* texts: empty text becomes null, everything else is kept exactly
* the snapshot and history keep rows without a key; jobs filter them

All readers use the declared schemas, so a scan reads only the columns a job
projects and filters reach the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.functions.numeric import empty_to_null, nan_to_null
from volatix.session import table_path
from volatix.sources.csv_files import read_csv_rows, set_aside
from volatix.sources.schemas import (
    CATEGORY_COLUMNS,
    HISTORY_SCHEMA,
    METRICS_SHEET_COLUMNS,
    METRICS_SHEET_SCHEMA,
    SNAPSHOT_DOUBLE_COLUMNS,
    SNAPSHOT_SCHEMA,
    STOCK_CATEGORY_COLUMNS,
    STOCK_DOUBLE_COLUMNS,
    STOCK_SNAPSHOT_SCHEMA,
)

SNAPSHOT_TABLE = "coin_snapshot"
HISTORY_TABLE = "coin_history"
METRICS_TABLE = "coin_metrics"
STOCK_SNAPSHOT_TABLE = "stock_snapshot"
STOCK_HISTORY_TABLE = "stock_history"


def read_snapshot_raw(spark: SparkSession, path: str) -> DataFrame:
    """All snapshot rows under the declared schema, NaN and empty text nulled."""
    return clean_snapshot(spark.read.schema(SNAPSHOT_SCHEMA).parquet(path))


def clean_snapshot(df: DataFrame) -> DataFrame:
    return df.select(
        empty_to_null("symbol").alias("symbol"),
        *[nan_to_null(c).alias(c) for c in SNAPSHOT_DOUBLE_COLUMNS],
        *[empty_to_null(c).alias(c) for c in CATEGORY_COLUMNS],
        "captured_at",
    )


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows that carry a symbol (repeats and re-captures kept)."""
    return read_snapshot_raw(spark, table_path(data_dir, SNAPSHOT_TABLE)).where(F.col("symbol").isNotNull())


def read_stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock snapshot rows that carry a symbol, cleaned like those of coins."""
    df = spark.read.schema(STOCK_SNAPSHOT_SCHEMA).parquet(table_path(data_dir, STOCK_SNAPSHOT_TABLE))
    return df.select(
        empty_to_null("symbol").alias("symbol"),
        *[nan_to_null(c).alias(c) for c in STOCK_DOUBLE_COLUMNS],
        *[empty_to_null(c).alias(c) for c in STOCK_CATEGORY_COLUMNS],
        "captured_at",
    ).where(F.col("symbol").isNotNull())


def read_history_raw(spark: SparkSession, path: str) -> DataFrame:
    """All history rows under the declared schema, NaN values nulled."""
    return clean_history(spark.read.schema(HISTORY_SCHEMA).parquet(path))


def clean_history(df: DataFrame) -> DataFrame:
    return df.select("symbol", "obs_ts", nan_to_null("value").alias("value"), "ingested_at", "seq")


def read_history(spark: SparkSession, data_dir: str, table: str = HISTORY_TABLE) -> DataFrame:
    """History rows with both a symbol and an observation time."""
    return read_history_raw(spark, table_path(data_dir, table)).where(
        F.col("symbol").isNotNull() & F.col("obs_ts").isNotNull()
    )


def read_metrics_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The positional sheet as text, with each row's position in its file.

    ``_row`` is the zero-based position of the row in its stored file and
    ``_file`` the file it came from; both come from the scan's metadata, so no
    global ordering is needed to find each file's first row.
    """
    df = spark.read.schema(METRICS_SHEET_SCHEMA).parquet(path)
    return df.select(
        *METRICS_SHEET_COLUMNS,
        F.col("_metadata.row_index").alias("_row"),
        F.col("_metadata.file_path").alias("_file"),
    )


def read_snapshot_csv(spark: SparkSession, path: str, aside: str) -> DataFrame:
    """``read_snapshot_raw`` for CSV files; rows that cannot be read are written to ``aside``."""
    return clean_snapshot(set_aside(read_csv_rows(spark, path, SNAPSHOT_SCHEMA), aside))


def read_history_csv(spark: SparkSession, path: str, aside: str) -> DataFrame:
    """``read_history_raw`` for CSV files; rows that cannot be read are written to ``aside``."""
    return clean_history(set_aside(read_csv_rows(spark, path, HISTORY_SCHEMA), aside))


def read_metrics_csv(spark: SparkSession, path: str, aside: str) -> DataFrame:
    """``read_metrics_sheet`` for CSV files; rows of another width are written to ``aside``."""
    return set_aside(read_csv_rows(spark, path, METRICS_SHEET_SCHEMA), aside)
