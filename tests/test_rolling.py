"""The chunked rolling deviation equals the plain window, however it is chunked."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from volatix.operators import rolling
from volatix.operators.rolling import time_chunks, rolling_stddev, sequence_chunks
from volatix.plans.history import profile_history, rolling_by_asset, seq_chunks
from volatix.sources.readers import read_history, read_history_raw

BASE = dt.datetime(2024, 1, 1)


def _plain(df, partition, order):
    w = (Window.partitionBy(*partition) if partition else Window).orderBy(*order).rowsBetween(-9, 0)
    return df.withColumn("expected", F.when(F.count("value").over(w) == 10, F.stddev_pop("value").over(w)))


def _history(spark, series):
    rows = []
    seq = 0
    for sym, values in series.items():
        for i, v in enumerate(values):
            seq += 1
            rows.append((sym, BASE + dt.timedelta(days=i), seq, v))
    return spark.createDataFrame(rows, "symbol string, obs_ts timestamp, seq long, value double")


def test_profile_fixture(spark):
    series = {
        "A": [float(i) for i in range(1, 13)],
        "B": [100.0] * 10,
        "C": [-1.0, 0.0, 1.0],
        "D": [None] + [float(i) for i in range(1, 11)],
    }
    prof = {r["symbol"]: r for r in profile_history(_history(spark, series)).collect()}
    assert abs(prof["A"]["std_dev"] - 2.872281) < 1e-6
    assert abs(prof["A"]["percent_sd"] - 0.441889) < 1e-6
    assert abs(prof["A"]["value_volatility_score"] - 1.692308) < 1e-6
    assert prof["B"]["std_dev"] == 0.0 and prof["B"]["percent_sd"] == 0.0
    assert prof["C"]["std_dev"] is None and prof["C"]["percent_sd"] is None
    assert prof["C"]["value_volatility_score"] == float("inf")
    assert abs(prof["D"]["std_dev"] - 2.872281) < 1e-6
    assert abs(prof["D"]["percent_sd"] - 0.522233) < 1e-6


def test_hot_asset_chunks_match_plain_window(spark):
    hist = read_history(spark, sf_dir("sf0.01")).select("symbol", "obs_ts", "seq", "value")
    # A tiny hot-asset threshold cuts every busy asset into many time chunks.
    chunked = rolling_by_asset(hist, hot_rows=37).select("symbol", "obs_ts", "seq", "value", "rolling_std", "window_rows")
    assert time_chunks(hist, ["symbol"], "obs_ts", 37).select("_chunk").distinct().count() > 10
    expected = _plain(hist, ["symbol"], ["obs_ts", "seq"])
    joined = chunked.groupBy("symbol", "obs_ts", "seq").agg(F.max("rolling_std").alias("got")).join(
        expected.groupBy("symbol", "obs_ts", "seq").agg(F.max("expected").alias("want")), ["symbol", "obs_ts", "seq"]
    )
    bad = joined.where(
        ~((F.col("got").isNull() & F.col("want").isNull()) | (F.abs(F.col("got") - F.col("want")) < 1e-9))
    )
    assert bad.count() == 0
    assert chunked.count() == hist.count()


def test_whole_feed_chunks_match_plain_window(spark):
    raw = read_history_raw(spark, f"{sf_dir('sf0.001')}/coin_history.parquet").select("symbol", "obs_ts", "seq", "value")
    rolled = rolling_stddev(sequence_chunks(raw, "seq", 97), [], ["seq"], "value", 10)
    expected = _plain(raw, [], ["seq"])
    got = rolled.groupBy("seq").agg(F.max("rolling_std").alias("got"), F.count(F.lit(1)).alias("n"))
    want = expected.groupBy("seq").agg(F.max("expected").alias("want"), F.count(F.lit(1)).alias("m"))
    joined = got.join(want, "seq")
    assert joined.count() == raw.select("seq").distinct().count()
    bad = joined.where(
        (F.col("n") != F.col("m"))
        | ~((F.col("got").isNull() & F.col("want").isNull()) | (F.abs(F.col("got") - F.col("want")) < 1e-9))
    )
    assert bad.count() == 0


def test_single_asset_file_order_equals_per_asset(spark):
    series = {"ONE": [float((i * 37) % 11) for i in range(40)]}
    hist = _history(spark, series)
    per_asset = rolling_by_asset(hist).select("seq", "rolling_std")
    whole = rolling_stddev(sequence_chunks(hist, "seq", 7), [], ["seq"], "value", 10).select(
        "seq", F.col("rolling_std").alias("w")
    )
    rows = per_asset.join(whole, "seq").collect()
    assert len(rows) == 40
    for r in rows:
        assert (r["rolling_std"] is None and r["w"] is None) or abs(r["rolling_std"] - r["w"]) < 1e-12


def test_slices_hold_equal_numbers_of_rows_however_times_are_bunched(spark):
    """99 of 100 rows lie in one day, a tenth of them at one moment, and a few are repeated."""
    day, n, target = 86_400_000_000, 40_000, 1000
    micros = F.when(F.col("id") % 100 == 0, F.col("id") * (day // 20)).when(F.col("id") % 10 == 1, F.lit(700 * day)).otherwise(700 * day + F.pmod(F.xxhash64("id"), F.lit(day)))
    rows = spark.range(n).select(F.lit("HOT").alias("symbol"), F.timestamp_micros(micros).alias("obs_ts"), F.col("id").alias("seq"), (F.col("id") % 97.0).alias("value"))
    others = spark.range(30).select(F.when(F.col("id") > 3, "COLD").alias("symbol"), F.timestamp_seconds("id").alias("obs_ts"), F.when(F.col("id") > 9, F.col("id")).alias("seq"), F.lit(1.0).alias("value"))
    history = rows.unionByName(rows.where("seq < 50")).unionByName(others)
    sliced = time_chunks(history, ["symbol"], "obs_ts", target, "seq")
    sizes = sliced.groupBy("symbol", "_chunk").agg(F.count("*").alias("n"), F.min(F.struct("obs_ts", "seq")).alias("low"), F.max(F.struct("obs_ts", "seq")).alias("high"))
    hot = sizes.where("symbol = 'HOT'").orderBy("_chunk").collect()
    assert sum(r["n"] for r in hot) == n + 50 and len(hot) > 25
    assert max(r["n"] for r in hot) <= 1.5 * target
    assert all(tuple(a["high"]) < tuple(b["low"]) for a, b in zip(hot, hot[1:]))
    assert {(r["symbol"], r["n"]) for r in sizes.where("_chunk = 0").collect()} == {("HOT", hot[0]["n"]), ("COLD", 26), (None, 4)}
    got = rolling_by_asset(rows, hot_rows=target).select("seq", "rolling_std")
    want = _plain(rows, ["symbol"], ["obs_ts", "seq"]).select("seq", "expected")
    assert got.join(want, "seq").where("abs(rolling_std - expected) < 1e-9 or rolling_std is null and expected is null").count() == n


def test_rows_are_shuffled_once_and_slices_of_hot_assets_are_not_joined_by_shuffles(spark):
    history = _history(spark, {"HOT": [float(i) for i in range(300)], "COLD": [1.0] * 20})
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert plan(rolling_by_asset(history)).count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan(rolling_by_asset(history, hot_rows=50))


def test_chunks_of_the_whole_feed_stop_growing_with_it(spark):
    width, chunks = seq_chunks(spark.range(100_000).withColumnRenamed("id", "seq"), per_core=1, most_rows=2_000)
    assert (width, chunks) == (2_000, 50)


def test_more_rows_are_sorted_in_more_tasks_not_in_larger_ones(spark, monkeypatch):
    history = _history(spark, {f"S{i}": [float(i)] * 20 for i in range(50)})
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" not in plan(rolling_by_asset(history))
    monkeypatch.setattr(rolling, "TASK_ROWS", 4)
    rolled = rolling_by_asset(history)
    assert "250), REPARTITION_BY_NUM" in plan(rolled) and plan(rolled).count("Exchange hashpartitioning") == 1
    assert rolled.where("rolling_std = 0").count() == 50 * 11
