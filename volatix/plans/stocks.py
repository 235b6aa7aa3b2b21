"""Risk scores of stocks, by the same three kinds of forests as those of coins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.functions.numeric import nan_to_null
from volatix.operators.latest import latest_per_key
from volatix.operators.scaling import fit_scaling
from volatix.operators.split import exact_holdout
from volatix.plans.history import max_drawdown
from volatix.plans.risk import SCORE_COLUMNS, RiskModel, Settings, predict, standardize, train_all
from volatix.plans.snapshot import encode_categories, with_volatility_labels
from volatix.session import fresh_dir
from volatix.sources.readers import STOCK_HISTORY_TABLE, read_history, read_stock_snapshot
from volatix.sources.schemas import STOCK_CATEGORY_COLUMNS
from volatix.sources.sinks import write_table

STOCK_MODELS = (
    RiskModel("market", ("max_drawdown",), 1, "risk_score1"),
    RiskModel("liquidity", ("market_cap_usd", "volume_usd_24h", "available_supply"), 3, "risk_score2"),
    RiskModel("issuer", tuple(STOCK_CATEGORY_COLUMNS), 3, "risk_score3"),
)
STOCK_FEATURES = [f for m in STOCK_MODELS for f in m.features]


def stock_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``symbol, avg_volatility`` and the raw features of each stock with a price history.

    A stock's latest capture counts. There is no metrics sheet for stocks, so
    the drawdown is that of their own prices. Missing numbers count as 0.
    """
    current = latest_per_key(read_stock_snapshot(spark, data_dir), ["symbol"], ["captured_at"])
    labelled = with_volatility_labels(encode_categories(current, STOCK_CATEGORY_COLUMNS))
    drawdowns = max_drawdown(read_history(spark, data_dir, STOCK_HISTORY_TABLE)).select("symbol", F.abs("max_drawdown").alias("max_drawdown"))
    return labelled.join(drawdowns, "symbol").select(
        "symbol", "avg_volatility", *[F.coalesce(nan_to_null(F.col(f).cast("double")), F.lit(0.0)).alias(f) for f in STOCK_FEATURES]
    )


def stock_risk_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None, settings: Settings | None = None) -> DataFrame:
    """Market, liquidity and issuer scores of every held-out stock and their mean, 1 low risk to 5 high.

    The forests learn the volatility label from the other stocks.
    """
    settings = settings or Settings()
    root = out_dir or fresh_dir(spark, "stock_risk_scores")
    rows = write_table(stock_model_rows(spark, data_dir), f"{root}/model_table")
    split = exact_holdout(rows, "symbol", settings.test_fraction, settings.seed)
    raw = write_table(rows.join(split, "symbol"), f"{root}/raw_features")
    matrix = standardize(raw, fit_scaling(raw.where(~F.col("held_out")), STOCK_FEATURES))
    fitted = train_all(matrix, settings, STOCK_MODELS)
    return write_table(predict(matrix.where("held_out"), fitted, STOCK_MODELS).select(*SCORE_COLUMNS), f"{root}/scores")
