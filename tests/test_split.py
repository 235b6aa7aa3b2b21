"""The exact hold-out split: size, determinism and independence of layout."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from volatix.operators.split import exact_holdout, folds


def _split(spark, symbols, partitions=4, seed=101):
    df = spark.createDataFrame([(s,) for s in symbols], "symbol string").repartition(partitions)
    return {r["symbol"]: r["held_out"] for r in exact_holdout(df, "symbol", 0.35, seed).collect()}


@settings(max_examples=8, deadline=None)
@given(st.sets(st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ", min_size=1, max_size=6), min_size=1, max_size=300))
def test_exact_size_and_complete(spark, symbols):
    out = _split(spark, sorted(symbols))
    assert set(out) == set(symbols)
    assert sum(out.values()) == math.ceil(0.35 * len(symbols))


def test_layout_and_order_do_not_matter(spark):
    symbols = [f"S{i:04d}" for i in range(997)]
    a = _split(spark, symbols, partitions=1)
    b = _split(spark, list(reversed(symbols)), partitions=7)
    assert a == b
    assert sum(a.values()) == math.ceil(0.35 * 997)


def test_repeated_keys_count_once(spark):
    out = _split(spark, ["A", "A", "B", "C", "C", "C"])
    assert set(out) == {"A", "B", "C"} and sum(out.values()) == 2


def test_seed_changes_membership(spark):
    symbols = [f"S{i:04d}" for i in range(200)]
    assert _split(spark, symbols, seed=101) != _split(spark, symbols, seed=7)


def test_folds_differ_by_at_most_one_key(spark):
    keys = spark.range(1003).select(F.col("id").cast("string").alias("k"))
    first = {r["k"]: r["fold"] for r in folds(keys, "k").collect()}
    again = {r["k"]: r["fold"] for r in folds(keys.orderBy(F.desc("k")).repartition(3), "k").collect()}
    sizes = Counter(first.values())
    assert first == again and len(first) == 1003
    assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) == 1
