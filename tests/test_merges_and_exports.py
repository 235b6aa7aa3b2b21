"""Merges follow the data at their path; exports keep blanks; hot assets spread over tasks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from volatix.operators.rolling import time_chunks
from volatix.plans.maintenance import merge_history_increment, snapshot_versions
from volatix.sources.schemas import SNAPSHOT_COLUMNS
from volatix.sources.csv_files import read_csv_rows
from volatix.sources.sinks import write_csv


def _history(spark, folder, days):
    rows = [("ABCDE", dt.datetime(2024, 6, 1) + dt.timedelta(days=d), float(d), dt.datetime(2024, 6, 2) + dt.timedelta(days=d), d) for d in days]
    schema = "symbol string, obs_ts timestamp, value double, ingested_at timestamp, seq long"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/coin_history.parquet")


def test_merge_takes_in_rows_that_arrive_later_at_the_same_path(spark, out_dir):
    _history(spark, out_dir, range(40))
    assert merge_history_increment(spark, out_dir, f"{out_dir}/merged").count() == 40
    _history(spark, out_dir, range(60))
    assert merge_history_increment(spark, out_dir, f"{out_dir}/merged").count() == 60
    again = merge_history_increment(spark, out_dir, f"{out_dir}/merged")
    assert again.count() == 60 and again.agg(F.max("n_versions")).first()[0] == 1


def test_captures_that_differ_by_microseconds_are_two(spark):
    other = [F.lit(None).cast("string").alias(c) for c in SNAPSHOT_COLUMNS if c not in ("symbol", "captured_at")]
    at = F.timestamp_micros(F.col("id") + 1_700_000_000_000_000).alias("captured_at")
    rows = spark.range(2).select(F.lit("ABCDE").alias("symbol"), at, *other)
    assert snapshot_versions(rows).select(F.explode("row_ids")).distinct().count() == 2


def test_csv_keeps_blanks_at_the_edges(spark, out_dir):
    frame = spark.createDataFrame([(" AB", 1.5), ("CD ", None)], "symbol string, value double")
    write_csv(frame, f"{out_dir}/csv")
    assert sorted(map(tuple, read_csv_rows(spark, f"{out_dir}/csv", frame.schema).select("symbol", "value").collect())) == [(" AB", 1.5), ("CD ", None)]


def test_slices_of_a_hot_asset_spread_over_partitions_after_a_shuffled_join(spark):
    rows = spark.range(4000).select(F.lit("HOT").alias("symbol"), F.timestamp_seconds("id").alias("obs_ts"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        sliced = time_chunks(rows, ["symbol"], "obs_ts", 100)
        assert sliced.select(F.spark_partition_id().alias("p")).distinct().count() > 3
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
