"""Monthly volatility forecasts and stock scores. All prices here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.conftest import sf_dir
from volatix.plans import risk, stocks


def test_stock_scores_cover_the_held_out_stocks(spark, out_dir):
    scores = stocks.stock_risk_scores(spark, sf_dir("sf0.01"), out_dir, risk.Settings(n_trees=10)).collect()
    raw = spark.read.parquet(f"{out_dir}/raw_features")
    held = {r.symbol for r in raw.where("held_out").collect()}
    labels = {r.avg_volatility for r in raw.where("not held_out").select("avg_volatility").distinct().collect()}
    assert len(scores) == len(held) == -(-raw.count() * 35 // 100) and {r.symbol for r in scores} == held
    for r in scores:
        each = (r.risk_score1, r.risk_score2, r.risk_score3)
        assert set(each) <= labels and abs(r.risk_score - sum(each) / 3) < 1e-9
