"""Risk models: hold-out split, standardized features, three random forests.

All three forests predict the volatility label ``avg_volatility``:

* market    -- |maximum drawdown|
* liquidity -- market cap, traded volume, circulating supply
* issuer    -- nine coded issuer attributes, taken as ordered numbers

The model table is written first, so the split, the scaling statistics and
the three fits read a stored table rather than re-running the joins and the
rolling windows. Training data is hash-partitioned by symbol, into partitions
whose number follows from the number of rows, and sorted within them, so a
seeded forest is the same in every run.

Trained models are saved under a name made from their training rows and
settings. Jobs that need the same models load them; changed rows give new ones.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volatix.functions.numeric import nan_to_null
from volatix.operators.positions import number_in_order
from volatix.operators.scaling import fit_scaling, scaled
from volatix.operators.split import exact_holdout
from volatix.plans.maintenance import batch_id
from volatix.plans.report import stored_model_table, volatility_report_rows
from volatix.plans.snapshot import stored_dictionary
from volatix.session import output_root, run_dir
from volatix.sources.readers import read_snapshot
from volatix.sources.sinks import write_table

SEED = 101
TEST_FRACTION = 0.35
N_TREES = 500
MAX_DEPTH = 3
MIN_LEAF_ROWS = 5
MAX_MEMORY_MB = 1024
ROWS_PER_PARTITION = 10_000

ISSUER_FEATURES = [
    "algorithm",
    "social_sentiment",
    "category",
    "github_status",
    "WhitePaperAvailability",
    "RoadmapAvailability",
    "ProductStatus",
    "TokenFunction",
    "PartnershipTraction",
]


@dataclass(frozen=True)
class RiskModel:
    name: str
    features: tuple[str, ...]
    per_split: int
    score_col: str


RISK_MODELS = (
    RiskModel("market", ("mdd",), 1, "risk_score1"),
    RiskModel("liquidity", ("market_cap_usd", "volume_usd_24h", "available_supply"), 3, "risk_score2"),
    RiskModel("issuer", tuple(ISSUER_FEATURES), 5, "risk_score3"),
)
RAW_FEATURES = [f for m in RISK_MODELS for f in m.features]
Z_COLUMNS = [f"{f}_z" for f in RAW_FEATURES]


@dataclass
class Settings:
    seed: int = SEED
    test_fraction: float = TEST_FRACTION
    n_trees: int = N_TREES
    max_depth: int = MAX_DEPTH
    min_leaf_rows: int = MIN_LEAF_ROWS


# --------------------------------------------------------------------------
# Split and features
# --------------------------------------------------------------------------


def split_model_rows(model_rows: DataFrame, seed: int = SEED, fraction: float = TEST_FRACTION):
    """(unique rows, split, conflicts): exact repeats count once, symbols with
    several distinct rows are set aside, the rest get the exact hash split."""
    distinct = model_rows.distinct()
    per_symbol = Window.partitionBy("symbol")
    counted = distinct.withColumn("_n", F.count(F.lit(1)).over(per_symbol))
    unique = counted.where(F.col("_n") == 1).drop("_n")
    conflicts = counted.where(F.col("_n") > 1).drop("_n")
    split = exact_holdout(unique.select("symbol"), "symbol", fraction, seed)
    return unique, split, conflicts


def raw_features(unique: DataFrame, split: DataFrame) -> DataFrame:
    """symbol, held_out, label and the 13 raw features (null or NaN as 0)."""
    rows = unique.join(split, "symbol", "inner")
    raw = {f: F.abs(F.col("mdd")) if f == "mdd" else F.col(f) for f in RAW_FEATURES}
    return rows.select(
        "symbol",
        "held_out",
        "avg_volatility",
        *[F.coalesce(nan_to_null(raw[f].cast("double")), F.lit(0.0)).alias(f) for f in RAW_FEATURES],
    )


def standardize(raw: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return raw.select(
        "symbol", "held_out", "avg_volatility", *[scaled(f, *of).alias(f"{f}_z") for f, of in stats.items()]
    )


@dataclass
class Prepared:
    root: str
    model_table: DataFrame
    split: DataFrame
    raw: DataFrame
    stats: dict[str, tuple[float, float]]
    matrix: DataFrame


def prepare(spark: SparkSession, data_dir: str, root: str, settings: Settings) -> Prepared:
    """Write the split (and quarantined symbols) and the feature matrix of the
    stored model table under ``root``; fit scaling statistics on training rows."""
    model_table = stored_model_table(spark, data_dir)
    unique, split, conflicts = split_model_rows(model_table, settings.seed, settings.test_fraction)
    write_table(conflicts, f"{root}/quarantine")
    split = write_table(split, f"{root}/split")
    raw = write_table(raw_features(unique, split), f"{root}/raw_features")
    stats = fit_scaling(raw.where(~F.col("held_out")), RAW_FEATURES)
    matrix = standardize(raw, stats)
    return Prepared(root, model_table, split, raw, stats, matrix)


# --------------------------------------------------------------------------
# Forests
# --------------------------------------------------------------------------


def assembled(df: DataFrame, model: RiskModel) -> DataFrame:
    return VectorAssembler(
        inputCols=[f"{f}_z" for f in model.features], outputCol=f"_x_{model.name}", handleInvalid="error"
    ).transform(df)


def training_rows(matrix: DataFrame) -> DataFrame:
    train = matrix.where(~F.col("held_out")).withColumn("_label", F.col("avg_volatility").cast("double"))
    return train.repartition(8 + train.count() // ROWS_PER_PARTITION, "symbol").sortWithinPartitions("symbol")


def fit_forest(train: DataFrame, model: RiskModel, settings: Settings) -> RandomForestClassificationModel:
    per_split = min(model.per_split, len(model.features))
    forest = RandomForestClassifier(
        featuresCol=f"_x_{model.name}",
        labelCol="_label",
        predictionCol=f"_p_{model.name}",
        rawPredictionCol=f"_raw_{model.name}",
        probabilityCol=f"_prob_{model.name}",
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy=str(per_split),
        seed=settings.seed,
        maxMemoryInMB=MAX_MEMORY_MB,
        minInstancesPerNode=settings.min_leaf_rows,
    )
    return forest.fit(assembled(train, model))


def predict(
    df: DataFrame, fitted: dict[str, RandomForestClassificationModel], models: tuple[RiskModel, ...] = RISK_MODELS
) -> DataFrame:
    """Add ``risk_score1..3`` (ints) and their unrounded mean ``risk_score``."""
    out = df
    for m in models:
        out = fitted[m.name].transform(assembled(out, m))
        out = out.withColumn(m.score_col, F.col(f"_p_{m.name}").cast("int"))
        out = out.drop(f"_x_{m.name}", f"_p_{m.name}", f"_raw_{m.name}", f"_prob_{m.name}")
    return out.withColumn(
        "risk_score", (F.col("risk_score1") + F.col("risk_score2") + F.col("risk_score3")) / F.lit(3.0)
    )


def train_all(
    matrix: DataFrame, settings: Settings, models: tuple[RiskModel, ...] = RISK_MODELS
) -> dict[str, RandomForestClassificationModel]:
    """Fit the three forests concurrently: each fit is a sequence of small
    jobs, so running them side by side keeps the executors busy."""
    train = training_rows(matrix).cache()
    try:
        with ThreadPoolExecutor(max_workers=len(models)) as pool:
            futures = {m.name: pool.submit(fit_forest, train, m, settings) for m in models}
            return {name: f.result() for name, f in futures.items()}
    finally:
        train.unpersist()


def save_models(spark: SparkSession, root: str, fitted, stats, settings: Settings) -> None:
    """Save each forest and the scaling statistics (one small JSON record)."""
    for name, model in fitted.items():
        model.write().overwrite().save(f"{root}/models/{name}")
    record = json.dumps({"stats": {k: list(v) for k, v in stats.items()}, "seed": settings.seed})
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{root}/models/scaling"
    )


def has_models(spark: SparkSession, root: str) -> bool:
    """Whether models were saved below ``root``; their scaling is written last."""
    try:
        return not spark.read.text(f"{root}/models/scaling").isEmpty()
    except AnalysisException:
        return False


def load_models(spark: SparkSession, root: str):
    fitted = {m.name: RandomForestClassificationModel.load(f"{root}/models/{m.name}") for m in RISK_MODELS}
    record = json.loads(spark.read.text(f"{root}/models/scaling").first()["value"])
    stats = {k: (float(v[0]), float(v[1])) for k, v in record["stats"].items()}
    return fitted, stats


@dataclass
class Trained:
    folder: str
    prepared: Prepared
    fitted: dict[str, RandomForestClassificationModel]


def trained_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: Settings | None = None
) -> Trained:
    """The three forests for the tables in ``data_dir``, saved with their
    scaling statistics and category codes.

    With ``out_dir`` they are trained anew and saved there. Otherwise those
    saved earlier for the same training rows and settings are loaded, if any.
    """
    settings = settings or Settings()
    prepared = prepare(spark, data_dir, run_dir(spark, "risk_models", out_dir), settings)
    key = hashlib.sha1(repr(settings).encode()).hexdigest()[:12]
    folder = prepared.root if out_dir else f"{output_root(spark)}/risk_models/{key}/{batch_id(prepared.raw)}"
    if not out_dir and has_models(spark, folder):
        return Trained(folder, prepared, load_models(spark, folder)[0])
    fitted = train_all(prepared.matrix, settings)
    stored_dictionary(read_snapshot(spark, data_dir), ISSUER_FEATURES, f"{folder}/models/codes")
    save_models(spark, folder, fitted, prepared.stats, settings)
    return Trained(folder, prepared, fitted)


SCORE_COLUMNS = ["symbol", "risk_score1", "risk_score2", "risk_score3", "risk_score"]


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def holdout_split(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """The shared hold-out split (``symbol, held_out``), written with the quarantined symbols."""
    root = run_dir(spark, "holdout_split", out_dir)
    model_table = stored_model_table(spark, data_dir)
    _, split, conflicts = split_model_rows(model_table, seed)
    write_table(conflicts, f"{root}/quarantine")
    return write_table(split, f"{root}/split")


def risk_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardized features (scaled on training rows) and label of every modelled asset."""
    prepared = prepare(spark, data_dir, run_dir(spark, "risk_feature_matrix", out_dir), Settings())
    return prepared.matrix


def train_risk_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: Settings | None = None
) -> DataFrame:
    """Fit and save the three forests with their scaling statistics; one summary row per model."""
    trained = trained_models(spark, data_dir, out_dir, settings)
    return _training_summary(spark, trained.prepared, trained.fitted, settings or Settings())


def _training_summary(spark, prepared: Prepared, fitted, settings: Settings) -> DataFrame:
    train = predict(prepared.matrix.where(~F.col("held_out")), fitted)
    acc = train.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg((F.col(m.score_col) == F.col("avg_volatility")).cast("double")).alias(m.name) for m in RISK_MODELS],
    ).first()
    rows = [
        (
            m.name,
            int(acc["n"]),
            ",".join(m.features),
            len(m.features),
            settings.n_trees,
            min(m.per_split, len(m.features)),
            float(acc[m.name]) if acc[m.name] is not None else 0.0,
        )
        for m in RISK_MODELS
    ]
    schema = (
        "model string, n_train bigint, features string, n_features int, n_trees int, "
        "features_per_split int, train_accuracy double"
    )
    return spark.createDataFrame(rows, schema)


def _scores(spark: SparkSession, data_dir: str, out_dir: str | None, settings: Settings | None) -> tuple[DataFrame, DataFrame]:
    """Score the held-out assets and write the scores.

    Returns (scores, labelled matrix rows)."""
    trained = trained_models(spark, data_dir, out_dir, settings)
    held_out = trained.prepared.matrix.where(F.col("held_out"))
    scores = write_table(predict(held_out, trained.fitted).select(*SCORE_COLUMNS), f"{trained.prepared.root}/scores")
    return scores, trained.prepared.matrix


def score_asset_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: Settings | None = None) -> DataFrame:
    """Market, liquidity and issuer forest scores of every held-out asset and their mean."""
    scores, _ = _scores(spark, data_dir, out_dir, settings)
    return scores


def _single(spark, data_dir, out_dir, settings, model: RiskModel) -> DataFrame:
    settings = settings or Settings()
    root = run_dir(spark, f"{model.name}_risk", out_dir)
    prepared = prepare(spark, data_dir, root, settings)
    train = training_rows(prepared.matrix)
    fitted = fit_forest(train, model, settings)
    out = fitted.transform(assembled(prepared.matrix.where(F.col("held_out")), model))
    return out.select("symbol", F.col(f"_p_{model.name}").cast("int").alias(model.score_col))


def market_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: Settings | None = None) -> DataFrame:
    """Held-out label predicted from the absolute maximum drawdown alone."""
    return _single(spark, data_dir, out_dir, settings, RISK_MODELS[0])


def liquidity_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: Settings | None = None) -> DataFrame:
    """Held-out label predicted from market cap, traded volume and circulating supply."""
    return _single(spark, data_dir, out_dir, settings, RISK_MODELS[1])


def issuer_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: Settings | None = None) -> DataFrame:
    """Held-out label predicted from nine coded issuer attributes."""
    return _single(spark, data_dir, out_dir, settings, RISK_MODELS[2])


def score_asset_risk_as_written(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: Settings | None = None
) -> DataFrame:
    """The original scoring quirks: held-out rows scaled by their own statistics
    and the liquidity score replaced by the market score."""
    trained = trained_models(spark, data_dir, out_dir, settings)
    held = trained.prepared.raw.where(F.col("held_out"))
    own_stats = fit_scaling(held, RAW_FEATURES)
    scored = predict(standardize(held, own_stats), trained.fitted)
    out = scored.withColumn("risk_score2", F.col("risk_score1")).withColumn(
        "risk_score", (F.col("risk_score1") * 2 + F.col("risk_score3")) / F.lit(3.0)
    )
    return write_table(out.select(*SCORE_COLUMNS), f"{trained.prepared.root}/scores_as_written")


def score_current_assets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, models_dir: str | None = None
) -> DataFrame:
    """Score every modelled asset, training ones included, with the saved models.

    ``models_dir`` is a folder written by ``train_risk_models``, whose assets,
    split and scaling are used; without one, the models for the present rows
    of ``data_dir`` are loaded, or trained if there are none.
    """
    if models_dir:
        fitted, stats = load_models(spark, models_dir)
        matrix = standardize(spark.read.parquet(f"{models_dir}/raw_features"), stats)
    else:
        trained = trained_models(spark, data_dir)
        fitted, matrix = trained.fitted, trained.prepared.matrix
    out = predict(matrix, fitted).select("symbol", "held_out", *SCORE_COLUMNS[1:])
    return write_table(out, f"{run_dir(spark, 'score_current_assets', out_dir)}/scores")


def _labelled_scores(spark, data_dir, out_dir=None) -> tuple[DataFrame, DataFrame]:
    scores, matrix = _scores(spark, data_dir, out_dir, None)
    labels = matrix.select("symbol", "held_out", "avg_volatility")
    return scores.join(labels, "symbol", "inner"), labels


def risk_model_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out accuracy of each model and the composite against the majority-label rate."""
    scored, labels = _labelled_scores(spark, data_dir, out_dir)
    # The most frequent training label (smaller label on ties): one value.
    top = (
        labels.where(~F.col("held_out"))
        .groupBy("avg_volatility")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("avg_volatility").asc())
        .first()
    )
    majority = F.lit(int(top["avg_volatility"]) if top else None).cast("int")
    preds = scored.select(
        "avg_volatility",
        F.explode(
            F.array(
                *[F.struct(F.lit(m.name).alias("model"), F.col(m.score_col).alias("predicted")) for m in RISK_MODELS],
                F.struct(
                    F.lit("composite").alias("model"), F.bround("risk_score", 0).cast("int").alias("predicted")
                ),
            )
        ).alias("_p"),
    ).select("avg_volatility", "_p.model", "_p.predicted")
    return preds.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("predicted") == F.col("avg_volatility")).cast("double")).alias("accuracy"),
        F.avg(F.coalesce(F.col("avg_volatility") == majority, F.lit(False)).cast("double")).alias("majority_rate"),
    )


def risk_confusion_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out assets per model, true label and predicted label."""
    scored, _ = _labelled_scores(spark, data_dir, out_dir)
    long = scored.select(
        F.col("avg_volatility").alias("label"),
        F.explode(
            F.array(*[F.struct(F.lit(m.name).alias("model"), F.col(m.score_col).alias("predicted")) for m in RISK_MODELS])
        ).alias("_p"),
    ).select("_p.model", "label", "_p.predicted")
    return long.groupBy("model", "label", "predicted").agg(F.count(F.lit(1)).alias("n_assets"))


def asset_risk_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out assets' report figures beside their three risk scores and composite."""
    scores = score_asset_risk(spark, data_dir, out_dir)
    report = volatility_report_rows(spark, data_dir).select(
        "symbol", "percent_sd", "value_volatility_score", "market_cap_usd", "price_usd", "avg_volatility"
    ).distinct()
    return report.join(scores, "symbol", "inner").select(
        "symbol",
        "percent_sd",
        "value_volatility_score",
        "market_cap_usd",
        "price_usd",
        "avg_volatility",
        "risk_score1",
        "risk_score2",
        "risk_score3",
        "risk_score",
    )


def high_risk_assets(spark: SparkSession, data_dir: str, threshold: float = 4.0, out_dir: str | None = None) -> DataFrame:
    """Held-out assets with a composite score of at least ``threshold``, riskiest first."""
    scores = score_asset_risk(spark, data_dir, out_dir).where(F.col("risk_score") >= F.lit(threshold))
    numbered = number_in_order(scores, [F.col("risk_score").desc(), F.col("symbol").asc()])
    return numbered.select(F.col("position").cast("int"), "symbol", "risk_score", "risk_score1", "risk_score2", "risk_score3")


def risk_label_agreement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per volatility label: held-out assets, mean composite score and mean absolute error."""
    scored, _ = _labelled_scores(spark, data_dir, out_dir)
    return scored.groupBy("avg_volatility").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.avg("risk_score").alias("mean_risk_score"),
        F.avg(F.abs(F.col("risk_score") - F.col("avg_volatility"))).alias("mean_abs_error"),
    )
