"""Sinks: whole-table writes and CSV export.

Whole-table writes use Spark's overwrite mode, so a rerun replaces the table.
Tables that are merged into are in ``buckets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_TIMES = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` (replacing it) and return the stored rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_csv(df: DataFrame, path: str, header: bool = True, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as UTF-8 CSV, by default with a header, quoting where needed.

    Doubles are written in Java's shortest round-trip form and times with
    their microseconds, so ``csv_files.read_csv_rows`` gives back the same values.
    """
    (
        df.write.mode("overwrite")
        .partitionBy(*partition_by or [])
        .option("header", str(header).lower())
        .option("encoding", "UTF-8")
        .option("timestampFormat", CSV_TIMES)
        .option("quoteAll", "false")
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
