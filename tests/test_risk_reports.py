"""Reports, tuning and streamed scores of the risk models share the saved models and agree with them."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from volatix.plans import risk, tuning
from volatix.streaming.risk_scores import stream_risk_scores


@pytest.fixture(scope="module")
def data_dir():
    return sf_dir("sf0.01")


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return risk.score_asset_risk(spark, data_dir)


def test_a_rerun_leaves_earlier_results_and_loads_the_models(spark, data_dir, scores, monkeypatch):
    n = scores.count()
    monkeypatch.setattr(risk, "train_all", lambda *_: pytest.fail("trained again"))
    again = risk.score_asset_risk(spark, data_dir)
    assert scores.count() == n and scores.exceptAll(again).isEmpty()


def test_confusion_counts_and_accuracies_agree(spark, data_dir, scores):
    n = scores.count()
    confusion = risk.risk_confusion_matrix(spark, data_dir).collect()
    evaluation = {r["model"]: r for r in risk.risk_model_evaluation(spark, data_dir).collect()}
    assert set(evaluation) == {"market", "liquidity", "issuer", "composite"}
    for model in ("market", "liquidity", "issuer"):
        cells = [r for r in confusion if r["model"] == model]
        hits = sum(r["n_assets"] for r in cells if r["label"] == r["predicted"])
        assert sum(r["n_assets"] for r in cells) == evaluation[model]["n_test"] == n
        assert math.isclose(hits / n, evaluation[model]["accuracy"])


def test_reports_cover_the_scored_assets(spark, data_dir, scores):
    high = risk.high_risk_assets(spark, data_dir, threshold=3.0).orderBy("position").collect()
    assert len(high) == scores.where("risk_score >= 3").count()
    assert [(-r["risk_score"], r["symbol"]) for r in high] == sorted((-r["risk_score"], r["symbol"]) for r in high)
    assert [r["position"] for r in high] == list(range(1, len(high) + 1))
    agreement = risk.risk_label_agreement(spark, data_dir).agg(F.sum("n_assets")).first()[0]
    assert agreement == scores.count()
    profile = risk.asset_risk_profile(spark, data_dir)
    assert profile.select("symbol").distinct().count() == scores.count()


def test_scores_as_written_repeat_the_market_score(spark, data_dir, scores):
    written = risk.score_asset_risk_as_written(spark, data_dir)
    assert written.count() == scores.count()
    assert written.where("risk_score2 <> risk_score1 or abs(risk_score - (2 * risk_score1 + risk_score3) / 3) > 1e-9").isEmpty()


def test_saved_split_is_kept_whatever_its_seed(spark, data_dir, out_dir):
    settings = risk.Settings(seed=7, n_trees=5)
    risk.train_risk_models(spark, data_dir, f"{out_dir}/models", settings)
    current = risk.score_current_assets(spark, data_dir, f"{out_dir}/current", f"{out_dir}/models")
    split = spark.read.parquet(f"{out_dir}/models/split")
    assert current.select("symbol", "held_out").exceptAll(split.select("symbol", "held_out")).isEmpty()


def test_streamed_captures_get_the_published_scores(spark, data_dir, scores, out_dir):
    streamed = stream_risk_scores(spark, data_dir, out_dir)
    captures = spark.read.parquet(f"{data_dir}/coin_snapshot.parquet").where("symbol <> ''").count()
    assert streamed.count() == captures
    assert stream_risk_scores(spark, data_dir, out_dir).count() == captures
    published = risk.score_current_assets(spark, data_dir)
    columns = ["symbol", "risk_score1", "risk_score2", "risk_score3"]
    assert published.select(columns).exceptAll(streamed.select(columns).distinct()).isEmpty()


def test_tuning_picks_the_best_pair(spark, data_dir):
    rows = tuning.tune_risk_models(spark, data_dir, depths=(1,), leaf_sizes=(1, 9)).collect()
    assert len(rows) == 6
    for model in ("market", "liquidity", "issuer"):
        tried = [r for r in rows if r["model"] == model]
        best = max(tried, key=lambda r: (r["cv_accuracy"], -r["max_depth"], r["min_leaf"]))
        assert [r for r in tried if r["chosen"]] == [best]
        assert all((r["test_accuracy"] is not None) == r["chosen"] for r in tried)
