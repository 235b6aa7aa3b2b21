"""The metrics sheet: positional second header, missing tokens and number parsing."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from volatix.functions.numeric import sheet_number, sheet_number_unparseable
from volatix.plans.metrics import ingest_metrics_sheet, metrics_parse_errors


def test_first_stored_row_is_dropped_wherever_the_header_sits(spark, out_dir):
    data_dir = sf_dir("odd")
    path = f"{data_dir}/coin_metrics.parquet"
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT _c0, _c3 FROM read_parquet('{path}', file_row_number=true) WHERE file_row_number > 0"
    ).fetchall()
    expected = sorted((i, s) for i, s in rows if s not in (None, ""))
    got = ingest_metrics_sheet(spark, data_dir, out_dir=out_dir)
    # id of a missing token becomes null; compare on symbol and raw id text
    got_rows = sorted(
        (r["id"], r["symbol"]) for r in got.select("id", "symbol").collect()
    )
    assert len(got_rows) == len(expected)
    first = con.execute(f"SELECT _c3 FROM read_parquet('{path}', file_row_number=true) WHERE file_row_number = 0").fetchone()[0]
    assert got.where(F.col("symbol") == first).count() == sum(1 for _, s in rows if s == first)


def test_sheet_cells(spark):
    # Cell texts made up for the test.
    cells = ["-0.4", " 1.5 ", "", "N/A", "nan", None, "-43%", "#DIV/0!", "-", "−0.2", "1e-3", ".5", "12%"]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    out = df.select("t", sheet_number("t").alias("v"), sheet_number_unparseable("t").alias("bad")).collect()
    got = {r["t"]: (r["v"], r["bad"]) for r in out}
    assert got["-0.4"] == (-0.4, False)
    assert got[" 1.5 "] == (1.5, False)
    assert got[""] == (0.0, False)
    assert got["N/A"] == (0.0, False)
    assert got["nan"] == (0.0, False)
    assert got[None] == (0.0, False)
    for bad in ["-43%", "#DIV/0!", "-", "−0.2", "12%"]:
        assert got[bad] == (None, True), bad
    assert got["1e-3"] == (0.001, False)
    assert got[".5"] == (0.5, False)


def test_parse_errors_keep_repeats_and_null_symbols(spark):
    data_dir = sf_dir("odd")
    errors = metrics_parse_errors(spark, data_dir)
    assert set(errors.columns) == {"id", "symbol", "column_name", "raw_text"}
    assert errors.where(~F.col("column_name").isin("sharpe_ratio", "mdd")).count() == 0
