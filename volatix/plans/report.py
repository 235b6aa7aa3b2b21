"""Report jobs joining the snapshot, the history profile and the metrics sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volatix.functions.numeric import is_finite, safe_divide, zero_non_finite
from volatix.operators.latest import latest_per_key
from volatix.plans.history import PROFILE_COLUMNS, daily_closes, dedupe_history, history_profile, profile_history, store_history
from volatix.plans.metrics import data_rows, metrics_table, store_metrics
from volatix.plans.snapshot import current_snapshot, encode_categories, features_from_snapshot, store_snapshot, with_volatility_labels
from volatix.plans import sql_views as _q
from volatix.plans.snapshot import SNAPSHOT_FEATURES_BODY as _SNAPSHOT_FEATURES_BODY
from volatix.session import fresh_dir, output_root, run_dir, table_path
from volatix.sources.readers import HISTORY_TABLE, METRICS_TABLE, SNAPSHOT_TABLE, read_history, read_history_csv, read_metrics_csv, read_snapshot, read_snapshot_csv
from volatix.sources.schemas import CATEGORY_COLUMNS, SNAPSHOT_DOUBLE_COLUMNS
from volatix.sources.buckets import Log
from volatix.sources.csv_files import read_csv_rows
from volatix.sources.sinks import write_csv, write_table

FEATURE_COLUMNS = [
    "available_supply",
    "price_usd",
    "price_btc",
    "volume_usd_24h",
    "market_cap_usd",
    "coin_market_cap",
    "total_supply",
    "max_supply",
    "algorithm",
    "percent_30_day_change_bin",
    "price_change_90",
    "price_change_30",
    "vola_score_90",
    "vola_score_30",
    "avg_volatility",
]
REPORT_COLUMNS = [*PROFILE_COLUMNS, *[c for c in FEATURE_COLUMNS if c not in ("vola_score_90", "vola_score_30")]]


def join_features_profile(features: DataFrame, profile: DataFrame) -> DataFrame:
    """Inner equi-join on the exact symbol; repeats on either side multiply."""
    return profile.join(features, "symbol", "inner").select(*PROFILE_COLUMNS, *FEATURE_COLUMNS)


def report_rows(joined: DataFrame) -> DataFrame:
    """Drop both bands and turn every null, NaN or infinite number into 0."""
    out = []
    for field in joined.schema.fields:
        name = field.name
        if name in ("vola_score_90", "vola_score_30"):
            continue
        if isinstance(field.dataType, T.DoubleType):
            out.append(zero_non_finite(name).alias(name))
        elif isinstance(field.dataType, T.IntegerType):
            out.append(F.coalesce(F.col(name), F.lit(0)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def volatility_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_rows(snapshot_history_join(spark, data_dir))


def snapshot_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot feature rows whose asset has a history profile, beside that profile."""
    features = features_from_snapshot(read_snapshot(spark, data_dir))
    return join_features_profile(features, history_profile(spark, data_dir))


def volatility_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Main report: snapshot features beside the history profile, every missing or
    infinite number zeroed, written to ``<out>/report`` (a rerun replaces it)."""
    out = run_dir(spark, "volatility_report", out_dir)
    return write_table(volatility_report_rows(spark, data_dir), f"{out}/report")


def export_volatility_report_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report as CSV with a header and return the files read back."""
    out = run_dir(spark, "export_volatility_report_csv", out_dir)
    report = volatility_report_rows(spark, data_dir)
    write_csv(report, f"{out}/csv")
    return read_csv_rows(spark, f"{out}/csv", report.schema).select(report.columns)


def category_volatility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category text: matched rows, mean finite percent_sd, mean label, share of labels >= 4."""
    snap = with_volatility_labels(read_snapshot(spark, data_dir)).select("symbol", "category", "avg_volatility")
    prof = history_profile(spark, data_dir).select("symbol", "percent_sd")
    joined = snap.join(prof, "symbol", "inner")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.when(is_finite("percent_sd"), F.col("percent_sd"))).alias("mean_percent_sd"),
        F.avg(F.col("avg_volatility").cast("double")).alias("mean_label"),
        F.avg(F.when(F.col("avg_volatility") >= 4, F.lit(1.0)).otherwise(F.lit(0.0))).alias("high_share"),
    )


MODEL_TABLE_SNAPSHOT = [
    "symbol",
    *[c for c in SNAPSHOT_DOUBLE_COLUMNS if not c.startswith("PriceMovement")],
    *CATEGORY_COLUMNS,
    "captured_at",
]


def model_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled model table of the tables in ``data_dir`` (not written)."""
    return join_model_table(read_snapshot(spark, data_dir), history_profile(spark, data_dir), metrics_table(spark, data_dir))


def inputs_name(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> str:
    """A name for the present files of some input tables, from their paths, sizes and times of change; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(data_dir, t) for t in tables])
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return "-".join(str(x) for x in files.agg(F.count(F.lit(1)), digest).first())


def stored_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled model table of the tables in ``data_dir``, built once for as long as their files stay the same."""
    name = inputs_name(spark, data_dir, (SNAPSHOT_TABLE, HISTORY_TABLE, METRICS_TABLE))
    log = Log(spark, f"{output_root(spark)}/model_tables/log")
    found = [r["folder"] for r in log.records() if r["inputs"] == name]
    if found:
        return spark.read.parquet(found[0])
    folder = fresh_dir(spark, "model_tables")
    table = write_table(model_table_rows(spark, data_dir), folder)
    log.add({"inputs": name, "folder": folder})
    return table


def join_model_table(snap: DataFrame, prof: DataFrame, metrics: DataFrame) -> DataFrame:
    """Encoded, labelled snapshot rows joined with the history profile and the
    metrics rows on the exact symbol."""
    labelled = with_volatility_labels(encode_categories(snap))
    left = labelled.select(
        *MODEL_TABLE_SNAPSHOT,
        (F.col("available_supply") * F.col("price_btc")).alias("coin_market_cap"),
        F.col("price_change_30").alias("percent_30_day_change"),
        "percent_30_day_change_bin",
        "price_change_90",
        "price_change_30",
        "vola_score_90",
        "vola_score_30",
        "avg_volatility",
    )
    joined = left.join(prof, "symbol", "inner").join(metrics, "symbol", "inner")
    return joined.select(*left.columns, *PROFILE_COLUMNS[1:], "id", "name", "sharpe_ratio", "mdd")


def build_model_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assemble and write the labelled model table to ``<out>/model_table``."""
    out = run_dir(spark, "build_model_table", out_dir)
    return write_table(model_table_rows(spark, data_dir), f"{out}/model_table")


def model_table_from_files(
    spark: SparkSession, snapshot_path: str, history_path: str, metrics_path: str, out_dir: str | None = None
) -> DataFrame:
    """The labelled model table from three folders of CSV files with headers.

    Rows are cleaned and set aside as by the three ingest jobs, whose tables are
    written below ``out_dir`` (a new folder by default) beside the model table.
    Rows that cannot be read are kept there too, as ``unreadable``.
    """
    out = out_dir or fresh_dir(spark, "model_table_from_files")
    snapshot = store_snapshot(read_snapshot_csv(spark, snapshot_path, f"{out}/snapshot/unreadable"), f"{out}/snapshot")
    history = store_history(read_history_csv(spark, history_path, f"{out}/history/unreadable"), f"{out}/history")
    metrics = store_metrics(data_rows(read_metrics_csv(spark, metrics_path, f"{out}/metrics/unreadable")), f"{out}/metrics")
    profile = profile_history(history.select("symbol", "obs_ts", "seq", "value"))
    return write_table(join_model_table(snapshot, profile, metrics), f"{out}/model_table")


def snapshot_price_check(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Each asset's current snapshot price against its latest daily close."""
    current = current_snapshot(read_snapshot(spark, data_dir)).select("symbol", "price_usd")
    closes = daily_closes(dedupe_history(read_history(spark, data_dir)))
    last = latest_per_key(closes, ["symbol"], ["obs_date"], ["close"]).select(
        "symbol", F.col("close").alias("last_close"), F.col("obs_date").alias("last_obs_date")
    )
    joined = current.join(last, "symbol", "inner")
    rel = F.when(
        F.col("price_usd").isNull() | (F.col("last_close") == 0), F.lit(None).cast("double")
    ).otherwise(safe_divide(F.abs(F.col("price_usd") - F.col("last_close")), F.col("last_close")))
    return joined.select("symbol", "price_usd", "last_close", "last_obs_date", rel.alias("rel_diff")).withColumn(
        "mismatch", F.coalesce(F.col("rel_diff") > F.lit(threshold), F.lit(False))
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return
# --------------------------------------------------------------------------

_FEATURES_CTE = "features AS (" + _SNAPSHOT_FEATURES_BODY + ")"
_BASE = (_q.SNAP_CTE, _q.LABELS_CTE, _q.DICT_CTE, _FEATURES_CTE, _q.HIST_CTE, _q.ROLLED_CTE, _q.PROFILE_CTE)
_JOIN_COLS = ", ".join(["p." + c for c in PROFILE_COLUMNS] + ["f." + c for c in FEATURE_COLUMNS])
_JOINED_CTE = f"joined AS (SELECT {_JOIN_COLS} FROM profile p JOIN features f ON f.symbol = p.symbol)"

SNAPSHOT_HISTORY_JOIN_SQL = _q.with_ctes(*_BASE, _JOINED_CTE, body="SELECT * FROM joined")


def _zero(c: str) -> str:
    if c in ("algorithm", "percent_30_day_change_bin", "avg_volatility"):
        return f"COALESCE({c}, 0) AS {c}"
    if c == "symbol":
        return c
    return f"CASE WHEN {_q.finite(c)} THEN {c} ELSE 0.0 END AS {c}"


VOLATILITY_REPORT_SQL = _q.with_ctes(
    *_BASE, _JOINED_CTE, body="SELECT " + ", ".join(_zero(c) for c in REPORT_COLUMNS) + " FROM joined"
)
EXPORT_VOLATILITY_REPORT_CSV_SQL = VOLATILITY_REPORT_SQL

CATEGORY_VOLATILITY_SUMMARY_SQL = _q.with_ctes(
    _q.SNAP_CTE,
    _q.LABELS_CTE,
    _q.HIST_CTE,
    _q.ROLLED_CTE,
    _q.PROFILE_CTE,
    "j AS (SELECT l.category, l.avg_volatility, p.percent_sd FROM labels l JOIN profile p ON p.symbol = l.symbol)",
    body="SELECT category, CAST(count(*) AS BIGINT) AS n_rows, "
    f"avg(CASE WHEN {_q.finite('percent_sd')} THEN percent_sd END) AS mean_percent_sd, "
    "avg(avg_volatility) AS mean_label, avg(CASE WHEN avg_volatility >= 4 THEN 1.0 ELSE 0.0 END) AS high_share "
    "FROM j GROUP BY category",
)

_MODEL_LEFT = (
    "mleft AS (SELECT s.symbol, "
    + ", ".join(f"s.{c}" for c in SNAPSHOT_DOUBLE_COLUMNS if not c.startswith("PriceMovement"))
    + ", "
    + ", ".join(f"CAST({_q.coded(c)} AS INTEGER) AS {c}" for c in CATEGORY_COLUMNS)
    + ", s.captured_at, s.available_supply * s.price_btc AS coin_market_cap, s.price_change_30 AS percent_30_day_change, "
    "s.percent_30_day_change_bin, s.price_change_90, s.price_change_30, s.vola_score_90, s.vola_score_30, "
    "s.avg_volatility FROM labels s)"
)

BUILD_MODEL_TABLE_SQL = _q.with_ctes(
    _q.SNAP_CTE,
    _q.LABELS_CTE,
    _q.DICT_CTE,
    _MODEL_LEFT,
    _q.HIST_CTE,
    _q.ROLLED_CTE,
    _q.PROFILE_CTE,
    _q.METRICS_CTE,
    body="SELECT l.*, p.std_dev, p.max_value, p.min_value, p.avg_value, p.percent_sd, p.value_volatility_score, "
    "m.id, m.name, m.sharpe_ratio, m.mdd FROM mleft l JOIN profile p ON p.symbol = l.symbol "
    "JOIN metrics m ON m.symbol = l.symbol",
)

SNAPSHOT_PRICE_CHECK_SQL = _q.with_ctes(
    _q.SNAP_CTE,
    _q.HIST_CTE,
    _q.DEDUPE_CTE,
    "cur AS (SELECT symbol, arg_max_null(price_usd, captured_at) AS price_usd FROM (SELECT DISTINCT * FROM snap_k) GROUP BY symbol)",
    "d AS (SELECT symbol, obs_ts, value, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date FROM dedupe WHERE value IS NOT NULL)",
    "closes AS (SELECT symbol, obs_date, arg_max(value, obs_ts) AS close FROM d GROUP BY symbol, obs_date)",
    "last AS (SELECT symbol, arg_max(close, obs_date) AS last_close, max(obs_date) AS last_obs_date FROM closes GROUP BY symbol)",
    "j AS (SELECT c.symbol, c.price_usd, l.last_close, l.last_obs_date, CASE WHEN c.price_usd IS NULL OR l.last_close = 0 "
    "THEN NULL ELSE abs(c.price_usd - l.last_close) / l.last_close END AS rel_diff FROM cur c JOIN last l ON l.symbol = c.symbol)",
    body="SELECT *, COALESCE(rel_diff > 0.1, false) AS mismatch FROM j",
)


def history_sharpe_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each metrics-sheet row beside a Sharpe ratio recomputed from the history.

    Daily simple returns between consecutive quoted days with a positive
    close (after restatements) give a per-asset mean and sample deviation;
    their ratio, annualised by the square root of 365 at a zero risk-free
    rate, is set against the sheet's value. The history side is reduced to
    one row per asset before the join, so repeated sheet symbols never
    multiply history rows; the window runs over one row per asset and day.
    """
    closes = daily_closes(dedupe_history(read_history(spark, data_dir))).where(F.col("close") > 0)
    by_day = Window.partitionBy("symbol").orderBy("obs_date")
    returns = closes.select("symbol", (F.col("close") / F.lag("close").over(by_day) - F.lit(1.0)).alias("r"))
    stats = returns.groupBy("symbol").agg(
        F.count("r").alias("n_returns"), F.avg("r").alias("mean_return"), F.stddev_samp("r").alias("return_sd")
    )
    sharpe = F.when(F.col("return_sd") > 0, F.col("mean_return") / F.col("return_sd") * F.lit(365.0**0.5))
    sheet = metrics_table(spark, data_dir).select("id", "name", "symbol", F.col("sharpe_ratio").alias("sheet_sharpe"))
    return (
        sheet.join(stats, "symbol", "left")
        .withColumn("history_sharpe", sharpe)
        .select(
            "id",
            "name",
            "symbol",
            "sheet_sharpe",
            F.coalesce("n_returns", F.lit(0)).alias("n_returns"),
            "mean_return",
            "return_sd",
            "history_sharpe",
            (F.col("history_sharpe") - F.col("sheet_sharpe")).alias("sharpe_gap"),
        )
    )


HISTORY_SHARPE_CHECK_SQL = _q.with_ctes(
    _q.HIST_CTE,
    _q.DEDUPE_CTE,
    _q.METRICS_CTE,
    "d AS (SELECT symbol, obs_ts, value, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date FROM dedupe "
    "WHERE value IS NOT NULL)",
    "c AS (SELECT symbol, obs_date, arg_max(value, obs_ts) AS close FROM d GROUP BY symbol, obs_date)",
    "r AS (SELECT symbol, close / lag(close) OVER (PARTITION BY symbol ORDER BY obs_date) - 1 AS r FROM c WHERE close > 0)",
    "s AS (SELECT symbol, count(r) AS n_returns, avg(r) AS mean_return, stddev_samp(r) AS return_sd FROM r GROUP BY symbol)",
    "j AS (SELECT m.id, m.name, m.symbol, m.sharpe_ratio AS sheet_sharpe, CAST(coalesce(s.n_returns, 0) AS BIGINT) AS n_returns, "
    "s.mean_return, s.return_sd, CASE WHEN s.return_sd > 0 THEN s.mean_return / s.return_sd * sqrt(365) END AS history_sharpe "
    "FROM metrics m LEFT JOIN s ON m.symbol = s.symbol)",
    body="SELECT *, history_sharpe - sheet_sharpe AS sharpe_gap FROM j",
)
