"""Risk-metrics sheet jobs: typed ingest and the list of unreadable cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.functions.numeric import is_missing_token, sheet_number, sheet_number_unparseable
from volatix.plans import sql_views as _q
from volatix.session import run_dir, table_path
from volatix.sources.readers import METRICS_TABLE, read_metrics_sheet
from volatix.sources.sinks import write_table

# Sheet columns by position: 0 id, 2 name, 3 symbol, 17 Sharpe ratio, 21 drawdown.
ID, NAME, SYMBOL, SHARPE, MDD = "_c0", "_c2", "_c3", "_c17", "_c21"


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of the sheet: every file's first stored row (a second header) dropped."""
    return data_rows(read_metrics_sheet(spark, table_path(data_dir, METRICS_TABLE)))


def data_rows(sheet: DataFrame) -> DataFrame:
    return sheet.where(F.col("_row") > 0)


def typed_metrics(rows: DataFrame) -> DataFrame:
    """``id, name, symbol, sharpe_ratio, mdd`` plus ``_bad`` (an unparseable number).

    Missing tokens give null text and 0.0 numbers; unparseable numbers give
    null. Symbols are kept exactly, only empty text counts as missing.
    """
    return rows.select(
        F.when(is_missing_token(ID), F.lit(None).cast("string")).otherwise(F.col(ID)).alias("id"),
        F.when(is_missing_token(NAME), F.lit(None).cast("string")).otherwise(F.col(NAME)).alias("name"),
        F.when(F.col(SYMBOL) == "", F.lit(None).cast("string")).otherwise(F.col(SYMBOL)).alias("symbol"),
        sheet_number(SHARPE).alias("sharpe_ratio"),
        sheet_number(MDD).alias("mdd"),
        (sheet_number_unparseable(SHARPE) | sheet_number_unparseable(MDD)).alias("_bad"),
    )


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed metrics rows with a symbol (repeats kept), not written."""
    return typed_metrics(sheet_rows(spark, data_dir)).where(F.col("symbol").isNotNull()).drop("_bad")


def ingest_metrics_sheet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the positional sheet and write the typed metrics table.

    Rows with an unparseable Sharpe ratio or drawdown stay in the table with a
    null number and are also written to ``<out>/quarantine``. Returns the
    stored ``<out>/metrics`` table.
    """
    out = run_dir(spark, "ingest_metrics_sheet", out_dir)
    return store_metrics(sheet_rows(spark, data_dir), out)


def store_metrics(rows: DataFrame, out: str) -> DataFrame:
    """Writes the typed rows, and those with an unreadable number once more apart; returns the former."""
    typed = typed_metrics(rows).where(F.col("symbol").isNotNull())
    write_table(typed.where(F.col("_bad")).drop("_bad"), f"{out}/quarantine")
    return write_table(typed.drop("_bad"), f"{out}/metrics")


def metrics_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharpe-ratio and drawdown cells that are neither missing nor a number."""
    rows = sheet_rows(spark, data_dir)
    cells = rows.select(
        F.col(ID).alias("id"),
        F.when(F.col(SYMBOL) == "", F.lit(None).cast("string")).otherwise(F.col(SYMBOL)).alias("symbol"),
        F.explode(
            F.array(
                F.struct(F.lit("sharpe_ratio").alias("column_name"), F.col(SHARPE).alias("raw_text")),
                F.struct(F.lit("mdd").alias("column_name"), F.col(MDD).alias("raw_text")),
            )
        ).alias("_cell"),
    ).select("id", "symbol", "_cell.column_name", "_cell.raw_text")
    return cells.where(sheet_number_unparseable("raw_text"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return
# --------------------------------------------------------------------------

INGEST_METRICS_SHEET_SQL = _q.with_ctes(_q.METRICS_CTE, body="SELECT id, name, symbol, sharpe_ratio, mdd FROM metrics")

METRICS_PARSE_ERRORS_SQL = _q.with_ctes(
    _q.METRICS_CTE,
    body=f"SELECT _c0 AS id, NULLIF(_c3, '') AS symbol, 'sharpe_ratio' AS column_name, _c17 AS raw_text FROM sheet "
    f"WHERE {_q.unparseable('_c17')} UNION ALL "
    f"SELECT _c0 AS id, NULLIF(_c3, '') AS symbol, 'mdd' AS column_name, _c21 AS raw_text FROM sheet "
    f"WHERE {_q.unparseable('_c21')}",
)
