"""Edge cases of the volatility expressions (ratios, flag, bands, label)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from volatix.functions.numeric import safe_divide, zero_non_finite
from volatix.plans.snapshot import with_volatility_labels

INF = float("inf")

# symbol, price_usd, move 30, move 90, ratio 30, ratio 90, flag, band 30, band 90, label
CASES = [
    ("FLAT", 2.0, 0.0, 0.0, 0.0, 0.0, 0, 1, 1, 1),
    ("NOMOVE", 2.0, None, None, 0.0, 0.0, 0, 1, 1, 1),
    ("NOPRICE", None, 500.0, 500.0, 0.0, 0.0, 0, 1, 1, 1),
    ("ZZ", 0.0, 0.0, 0.0, 0.0, 0.0, 0, 1, 1, 1),
    ("ZP", 0.0, -1.0, 1.0, INF, INF, 1, 5, 5, 5),
    ("H15", 2.0, 1.0, 0.0, 0.5, 0.0, 0, 2, 1, 2),
    ("H25", 2.0, 20.0, 49.0, 10.0, 24.5, 0, 3, 2, 2),
    ("LOW", 2.0, 19.0, 50.0, 9.5, 25.0, 0, 2, 3, 2),
    ("H35", 2.0, -100.0, 199.0, 50.0, 99.5, 0, 4, 3, 4),
    ("ATFLAG", 2.0, 123.0, 200.0, 61.5, 100.0, 0, 4, 4, 4),
    ("H45", 2.0, 124.0, 1000.0, 62.0, 500.0, 1, 4, 5, 4),
    ("TOP", 2.0, 200.0, -1000.0, 100.0, 500.0, 1, 5, 5, 5),
]


def test_labels_edge_cases(spark):
    df = spark.createDataFrame(
        [c[:4] for c in CASES],
        "symbol string, price_usd double, PriceMovement_Price_30day double, PriceMovement_Price_90day double",
    )
    got = {r["symbol"]: r for r in with_volatility_labels(df).collect()}
    for sym, _, _, _, r30, r90, flag, b30, b90, label in CASES:
        row = got[sym]
        assert row["price_change_30"] == r30, sym
        assert row["price_change_90"] == r90, sym
        assert row["percent_30_day_change_bin"] == flag, sym
        assert row["vola_score_30"] == b30, sym
        assert row["vola_score_90"] == b90, sym
        assert row["avg_volatility"] == label, sym


@pytest.mark.parametrize(
    "num,den,expected",
    [(1.0, 0.0, INF), (-1.0, 0.0, -INF), (0.0, 0.0, None), (None, 2.0, None), (3.0, None, None), (6.0, 3.0, 2.0)],
)
def test_safe_divide(spark, num, den, expected):
    row = spark.createDataFrame([(num, den)], "a double, b double").select(safe_divide("a", "b").alias("q")).first()
    assert row["q"] == expected


def test_zero_non_finite(spark):
    values = [INF, -INF, float("nan"), None, 3.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = [r["z"] for r in df.select(zero_non_finite("x").alias("z")).collect()]
    assert out == [0.0, 0.0, 0.0, 0.0, 3.0]


def test_bands_never_fall_as_ratio_grows(spark):
    ratios = [0.0, 1e-9, 5.0, 9.999, 10.0, 24.9, 25.0, 49.9, 50.0, 99.9, 100.0, 499.0, 500.0, 1e9, INF]
    df = spark.createDataFrame([(2.0, 2.0 * r if not math.isinf(r) else 1.0, 2.0 * r if not math.isinf(r) else 1.0) for r in ratios], "price_usd double, PriceMovement_Price_30day double, PriceMovement_Price_90day double")
    df = df.withColumn("price_usd", F.when(F.col("PriceMovement_Price_30day") == 1.0, F.lit(0.0)).otherwise(F.col("price_usd")))
    rows = with_volatility_labels(df).orderBy("price_change_30").collect()
    b30 = [r["vola_score_30"] for r in rows]
    b90 = [r["vola_score_90"] for r in rows]
    assert b30 == sorted(b30) and b90 == sorted(b90)
    for r in rows:
        assert min(r["vola_score_30"], r["vola_score_90"]) <= r["avg_volatility"] <= max(r["vola_score_30"], r["vola_score_90"])
