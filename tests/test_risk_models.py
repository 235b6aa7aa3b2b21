"""Risk models: split sizes, scaling, forest checks and the derived reports."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from volatix.plans import risk


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = sf_dir("sf0.01")
    out = str(tmp_path_factory.mktemp("risk"))
    scores = risk.score_asset_risk(spark, data_dir, out_dir=out)
    matrix = spark.read.parquet(f"{out}/raw_features")
    return data_dir, out, scores, matrix


def test_split_is_exact_and_shared(spark, run):
    data_dir, out, scores, matrix = run
    n = matrix.count()
    held = matrix.where("held_out").count()
    assert held == math.ceil(0.35 * n)
    assert scores.count() == held
    assert scores.select("symbol").distinct().count() == held
    assert matrix.select("symbol").distinct().count() == n


def test_scores_are_training_labels_and_beat_majority(spark, run):
    data_dir, out, scores, matrix = run
    train_labels = {r[0] for r in matrix.where(~F.col("held_out")).select("avg_volatility").distinct().collect()}
    for c in ("risk_score1", "risk_score2", "risk_score3"):
        assert {r[0] for r in scores.select(c).distinct().collect()} <= train_labels
    lo, hi = scores.agg(F.min("risk_score"), F.max("risk_score")).first()
    assert 1 <= lo <= hi <= 5
    labelled = scores.join(matrix.select("symbol", "avg_volatility"), "symbol")
    top = (
        matrix.where(~F.col("held_out")).groupBy("avg_volatility").count()
        .orderBy(F.desc("count"), "avg_volatility").first()["avg_volatility"]
    )
    n = labelled.count()
    majority = labelled.where(F.col("avg_volatility") == top).count() / n
    for c in ("risk_score1", "risk_score2", "risk_score3"):
        acc = labelled.where(F.col(c) == F.col("avg_volatility")).count() / n
        assert acc >= majority - 0.05, (c, acc, majority)


def test_training_rows_standardized(spark, run):
    data_dir, out, scores, matrix = run
    stats = risk.fit_scaling(matrix.where(~F.col("held_out")), risk.RAW_FEATURES)
    z = risk.standardize(matrix, stats).where(~F.col("held_out"))
    for c in risk.Z_COLUMNS:
        m, s = z.agg(F.avg(c), F.stddev_pop(c)).first()
        assert abs(m) < 1e-9
        assert abs(s - 1) < 1e-9 or s == 0


def test_saved_models_rescore_held_out_identically(spark, run):
    data_dir, out, scores, matrix = run
    current = risk.score_current_assets(spark, data_dir, out_dir=f"{out}/current", models_dir=out)
    assert current.count() == matrix.count()
    joined = current.where("held_out").join(scores, "symbol")
    assert joined.count() == scores.count()
    for c in ("risk_score1", "risk_score2", "risk_score3"):
        assert joined.where(current[c] != scores[c]).count() == 0


def test_summary_of_training(spark, run):
    data_dir, out, scores, matrix = run
    fitted, stats = risk.load_models(spark, out)
    summary = {r["model"]: r for r in risk._training_summary(spark, risk.Prepared(out, None, None, matrix, stats, risk.standardize(matrix, stats)), fitted, risk.Settings()).collect()}
    n = matrix.count()
    for name, k, per in (("market", 1, 1), ("liquidity", 3, 3), ("issuer", 9, 5)):
        assert summary[name]["n_train"] == n - math.ceil(0.35 * n)
        assert summary[name]["n_features"] == k and summary[name]["features_per_split"] == per
        assert summary[name]["n_trees"] == 500
        assert 0 <= summary[name]["train_accuracy"] <= 1
