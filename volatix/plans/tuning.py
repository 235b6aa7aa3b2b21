"""Choice of the forest settings by cross-validation on the training assets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.operators.split import folds
from volatix.plans.risk import RISK_MODELS, RiskModel, Settings, assembled, fit_forest, prepare, training_rows
from volatix.session import run_dir
from volatix.sources.sinks import write_table

DEPTHS = (3, 5)
LEAF_SIZES = (1, 5)
N_FOLDS = 5
FOLD_TREES = 40
FITS_AT_ONCE = 8


def _n_correct(train: DataFrame, test: DataFrame, model: RiskModel, settings: Settings) -> int:
    """How many rows of ``test`` a forest fitted on ``train`` predicts correctly."""
    if train.isEmpty():
        return 0
    predicted = fit_forest(train, model, settings).transform(assembled(test, model))
    return predicted.where(F.col(f"_p_{model.name}") == F.col("avg_volatility")).count()


def tune_risk_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depths: tuple[int, ...] = DEPTHS,
    leaf_sizes: tuple[int, ...] = LEAF_SIZES,
) -> DataFrame:
    """Each model's cross-validated accuracy for every tree depth and leaf size, and the best pair's held-out accuracy.

    Every training asset is predicted once per pair, by a smaller forest grown
    on the other folds. Held-out assets are looked at only after the choice.
    Ties go to the shallower trees, then to the larger leaves. The driver
    holds one number for each fit.
    """
    settings = Settings()
    root = run_dir(spark, "tune_risk_models", out_dir)
    matrix = prepare(spark, data_dir, root, settings).matrix
    keys = matrix.where(~F.col("held_out")).select("symbol")
    rows = write_table(training_rows(matrix).join(folds(keys, "symbol", N_FOLDS, settings.seed), "symbol"), f"{root}/folds")
    # Each fold's rows in the same partitions and order in every run.
    rows = training_rows(rows).cache()
    held_out = matrix.where("held_out").cache()
    n_train, n_test = rows.count(), held_out.count()

    def in_fold(model: RiskModel, depth: int, leaf: int, fold: int) -> int:
        tried = replace(settings, n_trees=FOLD_TREES, max_depth=depth, min_leaf_rows=leaf)
        return _n_correct(rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold), model, tried)

    def on_held_out(model: RiskModel, depth: int, leaf: int) -> int:
        return _n_correct(rows, held_out, model, replace(settings, max_depth=depth, min_leaf_rows=leaf))

    pairs = list(product(depths, leaf_sizes))
    try:
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            fits = {
                (m.name, *pair): [pool.submit(in_fold, m, *pair, fold) for fold in range(N_FOLDS)]
                for m in RISK_MODELS
                for pair in pairs
            }
            correct = {key: sum(f.result() for f in of_pair) for key, of_pair in fits.items()}
            best = {m.name: max(pairs, key=lambda p: (correct[m.name, *p], -p[0], p[1])) for m in RISK_MODELS}
            tests = {m.name: pool.submit(on_held_out, m, *best[m.name]) for m in RISK_MODELS}
            tested = {name: f.result() for name, f in tests.items()}
    finally:
        rows.unpersist()
        held_out.unpersist()
    result = [
        (
            name,
            depth,
            leaf,
            n_train,
            n / n_train if n_train else None,
            best[name] == (depth, leaf),
            tested[name] / n_test if best[name] == (depth, leaf) and n_test else None,
        )
        for (name, depth, leaf), n in correct.items()
    ]
    schema = (
        "model string, max_depth int, min_leaf int, n_train bigint, cv_accuracy double, chosen boolean, test_accuracy double"
    )
    return write_table(spark.createDataFrame(result, schema), f"{root}/tuning")
