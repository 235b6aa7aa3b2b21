"""CSV files with missing cells, damaged lines and quoted line breaks. All rows are made up for the tests."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volatix.plans.history import profile_price_file
from volatix.sources.csv_files import MISSING, numbered_records, read_csv_rows, set_aside

PRICES = "symbol string, value double, n long, at timestamp"


@pytest.fixture()
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = {k: spark.conf.get(k, None) for k in names}
    for key, value in names.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def test_missing_cells_and_bad_rows_stop_nothing(spark, tmp_path):
    lines = ["symbol,value,n,at", *(f"NA,{m},{m},{m}" for m in MISSING), "AB,1.5,2,2024-01-02T03:04:05.000006Z", "CD,error,1,", "EF,1", "GH,1,2,,5", "", '" I,""J""", -2 ,3,']
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    rows = read_csv_rows(spark, str(tmp_path), T.StructType.fromDDL(PRICES))
    good = set_aside(rows, str(tmp_path / "_aside")).orderBy("_row").select("symbol", "value", "n", F.unix_micros("at")).collect()
    assert [tuple(r) for r in good] == [*[("NA", None, None, None)] * len(MISSING), ("AB", 1.5, 2, 1_704_164_645_000_006), (' I,"J"', -2.0, 3, None)]
    bad = spark.read.parquet(str(tmp_path / "_aside")).orderBy("_row").collect()
    n = len(MISSING) + 1
    assert [(r["_row"], r["_problem"], r["_record"]) for r in bad] == [(n, "value is no double", "CD,error,1,"), (n + 1, "not 4 fields", "EF,1"), (n + 2, "not 4 fields", "GH,1,2,,5")]


def test_one_file_in_many_splits_keeps_its_order(spark, tmp_path, small_splits):
    rng = random.Random(3)
    cell = lambda: "".join(rng.choice(['a', 'é', ' ', ',', '"', "\n", "\r\n", "b", "1"]) for _ in range(rng.randrange(1, 12)))
    rows = [[f"x{i}", cell(), str(i)] for i in range(3000)]
    rows[1500][1] = "long\n" * 3000  # spans several splits
    for name, some in (("a.csv", rows), ("b.csv", rows[:5]), ("c.csv", [])):
        buffer = io.StringIO(newline="")
        csv.writer(buffer, lineterminator="\n").writerows([["k", "text", "i"], *some])
        (tmp_path / name).write_bytes(buffer.getvalue().encode())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
    read = read_csv_rows(spark, str(tmp_path), T.StructType.fromDDL("k string, text string, i long"))
    found = {}
    for r in read.orderBy("_file", "_row").collect():
        found.setdefault(r["_file"][-5:], []).append((r["_row"], [r["k"], r["text"], str(r["i"])], r["_problem"]))
    assert found == {"a.csv": [(i, r, None) for i, r in enumerate(rows)], "b.csv": [(i, r, None) for i, r in enumerate(rows[:5])]}
    assert numbered_records(spark, str(tmp_path / "c.csv")).count() == 1


def test_files_are_read_once_however_often_their_rows_are_used(spark, tmp_path):
    (tmp_path / "a.csv").write_text("symbol,value\nAB,1\nCD,error\n")
    good = set_aside(read_csv_rows(spark, str(tmp_path / "a.csv"), T.StructType.fromDDL("symbol string, value double")), str(tmp_path / "aside"))
    assert all(file.endswith(".parquet") for file in good.inputFiles()) and good.count() == 1


def test_prices_of_one_file_are_not_sent_to_one_task(spark, tmp_path):
    (tmp_path / "a.csv").write_text("symbol,value\n" + "AB,1\nCD,2\n" * 20)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        profile = profile_price_file(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"))
        assert "SortMergeJoin" not in profile._jdf.queryExecution().executedPlan().toString()
        assert [(r["symbol"], r["n_rows"]) for r in profile.orderBy("symbol").collect()] == [("AB", 20), ("CD", 20)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
