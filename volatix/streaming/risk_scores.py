"""Risk scores of snapshot captures as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.functions.numeric import nan_to_null
from volatix.operators.encoding import encode_with_dictionary
from volatix.plans.metrics import metrics_table
from volatix.plans.risk import ISSUER_FEATURES, RAW_FEATURES, load_models, predict, trained_models
from volatix.operators.scaling import scaled
from volatix.session import job_dir
from volatix.sources.readers import SNAPSHOT_TABLE
from volatix.sources.schemas import SNAPSHOT_SCHEMA
from volatix.streaming.jobs import clean_snapshot_stream, read_batches, run_to_end, stream_table, write_batch

SCORES_SCHEMA = (
    "symbol string, captured_at timestamp, risk_score1 int, risk_score2 int, risk_score3 int, risk_score double"
)


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Score every streamed capture with the saved risk models, repeats included.

    ``models_dir`` is a folder written by ``train_risk_models``; without one,
    the models for the tables in ``data_dir`` are loaded, or trained if there
    are none. The drawdown is that of the metrics sheet. Missing numbers count
    as 0 and unknown category texts as -1, so an asset needs no history to be
    scored. Captures without a symbol go to ``<out>/quarantine``. A stopped run
    goes on from its saved progress.
    """
    root = job_dir(spark, "stream_risk_scores", out_dir, data_dir)
    models = models_dir or trained_models(spark, data_dir).folder
    fitted, stats = load_models(spark, models)
    codes = spark.read.parquet(f"{models}/models/codes")
    drawdowns = metrics_table(spark, data_dir).groupBy("symbol").agg(F.max(F.abs(nan_to_null("mdd"))).alias("mdd"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("symbol").isNull()), f"{root}/quarantine", batch_id)
        keyed = batch.where(F.col("symbol").isNotNull())
        rows = encode_with_dictionary(keyed, codes, ISSUER_FEATURES).join(drawdowns, "symbol", "left")
        raw = {f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in RAW_FEATURES}
        matrix = rows.select("symbol", "captured_at", *[scaled(raw[f], *stats[f]).alias(f"{f}_z") for f in RAW_FEATURES])
        scores = predict(matrix, fitted).select("symbol", "captured_at", "risk_score1", "risk_score2", "risk_score3", "risk_score")
        write_batch(scores, f"{root}/scores", batch_id)

    captures = clean_snapshot_stream(stream_table(spark, data_dir, SNAPSHOT_TABLE, SNAPSHOT_SCHEMA, max_files))
    run_to_end(captures, f"{root}/_checkpoint", handle)
    return read_batches(spark, f"{root}/scores", SCORES_SCHEMA)
