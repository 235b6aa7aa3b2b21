"""Approximate profiles and quantiles against exact ones."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from volatix.operators.sampling import sampled_mean_stddev
from volatix.plans import history, snapshot


def test_some_slices_give_the_mean_deviation_within_one_percent(spark):
    """Made-up prices whose swings grow and shrink slowly, and an asset without prices."""
    noise = F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000.0
    rows = spark.range(2_000_000).select(
        F.lit("HOT").alias("symbol"), F.timestamp_seconds(F.col("id") * F.col("id") / 10_000).alias("obs_ts"), F.col("id").alias("seq"), (100 + noise * (2 + F.sin(F.col("id") / 250_000.0))).alias("value")
    )
    none = spark.range(25_000).select(F.lit("NONE").alias("symbol"), F.timestamp_seconds("id").alias("obs_ts"), F.col("id").alias("seq"), F.lit(None).cast("double").alias("value"))
    found = {r["symbol"]: r for r in sampled_mean_stddev(rows.unionByName(none)).collect()}
    exact = history.rolling_by_asset(rows).agg(F.avg("rolling_std")).first()[0]
    assert abs(found["HOT"]["std_dev"] / exact - 1) < 0.01 and found["HOT"]["n_windows"] < 600_000
    assert tuple(found["NONE"]) == ("NONE", None, 0)


@pytest.mark.parametrize("busy_rows", [100_000, 1000])
def test_approximate_profile(spark, busy_rows):
    rows = history.read_history(spark, sf_dir("sf0.01"))
    found = {r["symbol"]: r.asDict() for r in history.approx_profile(rows, busy_rows, slice_rows=200).collect()}
    want = {r["symbol"]: r.asDict() for r in history.history_profile(spark, sf_dir("sf0.01")).collect()}
    assert found.keys() == want.keys()
    for symbol, exact in want.items():
        for column, value in exact.items():
            own = found[symbol][column]
            assert own == value or own == pytest.approx(value, rel=0.011 if column in ("std_dev", "percent_sd") and busy_rows == 1000 else 1e-9), (symbol, column)


def rank_error(values: list[float], q: float, found: float) -> float:
    """How far ``found`` lies from the ``q``-quantile of sorted values, as a share of their number."""
    low, high = bisect_left(values, found) / len(values), bisect_right(values, found) / len(values)
    return max(0.0, low - q, q - high)


def test_approximate_counts_and_quantiles(spark):
    data_dir = sf_dir("sf0.01")
    rows = history.read_history(spark, data_dir)
    exact = {r[0]: r[1] for r in rows.groupBy(history.utc_date("obs_ts")).agg(F.count_distinct("symbol")).collect()}
    near = {r["obs_date"]: r["approx_assets"] for r in history.approx_assets_per_day(spark, data_dir).collect()}
    assert near.keys() == exact.keys() and all(abs(near[d] - n) <= max(1, 0.05 * n) for d, n in exact.items())
    prices = defaultdict(list)
    for r in rows.where("value is not null").orderBy("value").collect():
        prices[r["symbol"]].append(r["value"])
    medians = history.approx_median_price(spark, data_dir).collect()
    assert {r["symbol"]: r["n_values"] for r in medians} == {s: len(v) for s, v in prices.items()}
    assert all(rank_error(prices[r["symbol"]], q, r[c]) <= 0.001 for r in medians for c, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)))


@pytest.mark.parametrize(
    "approximate,exact,measures",
    [
        (snapshot.approx_change_ratio_quantiles, snapshot.volatility_labels, ["price_change_30", "price_change_90"]),
        (history.approx_percent_sd_quantiles, history.history_profile, ["percent_sd", "value_volatility_score"]),
    ],
)
def test_approximate_quantiles_across_assets(spark, approximate, exact, measures):
    data_dir = sf_dir("sf0.01")
    rows = exact(spark, data_dir).select(*measures).collect()
    values = {m: sorted(r[m] for r in rows if r[m] is not None and abs(r[m]) < float("inf")) for m in measures}
    found = approximate(spark, data_dir).collect()
    assert {(r["measure"], r["n_values"]) for r in found} == {(m, len(v)) for m, v in values.items()} and len(found) == 14
    assert all(rank_error(values[r["measure"]], r["q"], r["value"]) <= 0.001 for r in found)
