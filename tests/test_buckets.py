"""Stored tables change only where they must. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from volatix.functions.volatility import utc_month
from volatix.operators import rolling
from volatix.plans.history import profile_from_rolled, rolling_by_asset
from volatix.sources.buckets import BucketedTable, replacing
from volatix.streaming.rolling_store import RollingStore, months_of
from tests.conftest import normalized

SCHEMA = "symbol string, obs_ts timestamp, seq long, value double"


def prices(spark, rows):
    return spark.createDataFrame([(s, dt.datetime(2024, 1, 1) + dt.timedelta(days=d), q, v) for s, d, q, v in rows], SCHEMA)


def test_a_small_batch_leaves_most_files_untouched(spark, out_dir):
    table = BucketedTable(spark, f"{out_dir}/t", SCHEMA, ["symbol"], utc_month("obs_ts"))
    rows = [(f"S{i}", d, i, 1.0) for i in range(40) for d in range(0, 300, 10)]
    merge = replacing(["symbol", "obs_ts"])
    table.merge(prices(spark, rows), merge, "one")
    before = set(table.read().inputFiles())
    table.merge(prices(spark, [("S1", 0, 1, 2.0), ("S2", 500, 2, 2.0)]), merge, "two")
    table.merge(prices(spark, [("S1", 0, 1, 3.0)]), merge, "two")  # the same batch again
    table.merge(prices(spark, []), merge, "none")
    after = set(table.read().inputFiles())
    assert len(before) == 10 and len(before - after) == 1 and len(after - before) == 2
    assert table.read().count() == len(rows) + 1 and table.state().rows == len(rows) + 1
    assert [r.value for r in table.read().where("value > 1").collect()] == [2.0, 2.0]
    assert table.read_touched(prices(spark, [("S2", 500, 0, 0.0)])).count() == 1


def test_an_outgrown_table_is_dealt_anew(spark, out_dir):
    table = BucketedTable(spark, f"{out_dir}/t", SCHEMA, ["symbol"], bucket_rows=5)
    for i in range(20):
        table.append(prices(spark, [(f"S{i}{k}", k, k, 1.0) for k in range(40)]), str(i))
        assert table.read().count() == 40 * (i + 1) == table.state().rows
    assert table.state().hashes == 128 and table.has_batch("0")


def test_rolling_store_equals_the_whole_history_and_reads_old_rows_only_for_late_ones(spark, out_dir, monkeypatch):
    rng = random.Random(7)
    feed = [(f"S{i}", d, 1000 * i + d, rng.choice([None, float(rng.randrange(50))])) for i in range(6) for d in range(0, 5 + 60 * i, 1 + i % 3)]
    feed = [(s, d, q, v if v is not None or q % 9 else None) for s, d, q, v in feed]
    feed.sort(key=lambda r: r[1])
    late = [feed.pop(k) for k in (300, 200, 100, 5)] + feed[40:43]  # and repeated rows
    store, reads = RollingStore(spark, out_dir), []
    monkeypatch.setattr(store.rows, "read_touched", lambda rows: reads.append(rows.count()) or BucketedTable.read_touched(store.rows, rows))
    third = len(feed) // 3
    batches = [feed[:third], feed[third : 2 * third], feed[2 * third :], late]
    for i, rows in enumerate(batches):
        store.add(prices(spark, rows), str(i))
        store.add(prices(spark, rows), str(i))
        assert len(reads) == i + 1 and (reads[-1] > 0) == (i == 3)
    want = rolling_by_asset(prices(spark, sum(batches, []))).select("symbol", "obs_ts", "seq", "value", "rolling_std", "window_rows")
    assert normalized(map(tuple, store.rows.read().collect())) == normalized(map(tuple, want.collect()))
    assert normalized(map(tuple, store.profile().collect())) == normalized(map(tuple, profile_from_rolled(want).collect()))


def test_rows_that_take_work_are_worked_out_once(spark, out_dir):
    """``within`` says where they lie; sums by month need one shuffle of the rows."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def slow(value):
        seen.add(1)
        return value

    rows = prices(spark, [(f"S{i}", i, i, 1.0) for i in range(40)])
    for name, change in (("merge", lambda table, *rest: table.merge(rest[0], replacing(["symbol", "obs_ts"]), rest[1], rest[2])), ("append", BucketedTable.append)):
        before = seen.value
        table = BucketedTable(spark, f"{out_dir}/{name}", SCHEMA, ["symbol"], utc_month("obs_ts"))
        change(table, rows.withColumn("value", slow("value")), "one", rows)
        assert table.read().count() == 40 == seen.value - before
    plan = months_of(rows.withColumn("rolling_std", F.lit(1.0)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_sums_by_month_take_more_tasks_when_there_are_more_rows(spark, monkeypatch):
    rows = prices(spark, [(f"S{i}", 2 * d, d, 1.0) for i in range(20) for d in range(20)]).withColumn("rolling_std", F.lit(1.0))
    monkeypatch.setattr(rolling, "TASK_ROWS", 10)
    months = months_of(rows)
    plan = months._jdf.queryExecution().executedPlan().toString()
    assert "40), REPARTITION_BY_NUM" in plan and plan.count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r) for r in months.groupBy("month", "n_rows").count().collect()) == [("2024-01", 16, 20), ("2024-02", 4, 20)]


def test_a_first_batch_gets_no_more_buckets_than_its_rows_need(spark, out_dir):
    table = BucketedTable(spark, out_dir, SCHEMA, ["symbol"], utc_month("obs_ts"), bucket_rows=10)
    table.append(prices(spark, [(f"S{i}", 31 * m, i, 1.0) for i in range(20) for m in range(10)]), "one")
    assert table.state().hashes == 1 and len(table.state().places) == 10
