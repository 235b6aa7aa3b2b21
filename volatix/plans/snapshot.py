"""Snapshot jobs: ingest, current rows, category codes, volatility labels.

Every job reads ``coin_snapshot`` from ``data_dir`` and, unless it says
otherwise, works on rows that carry a symbol with repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.functions.numeric import is_finite
from volatix.functions.volatility import (
    BAND_EDGES_30,
    BAND_EDGES_90,
    LARGE_MOVE_CUTOFF,
    change_ratio,
    large_move_flag,
    volatility_band,
    volatility_label,
)
from volatix.operators.encoding import category_dictionary as build_dictionary
from volatix.operators.encoding import encode_with_dictionary
from volatix.operators.latest import latest_per_key
from volatix.operators.positions import number_in_order
from volatix.plans import sql_views as _q
from volatix.session import fresh_dir, run_dir, table_path
from volatix.sources.readers import SNAPSHOT_TABLE, read_snapshot, read_snapshot_raw
from volatix.sources.schemas import CATEGORY_COLUMNS, SNAPSHOT_COLUMNS
from volatix.sources.sinks import write_table

LABEL_COLUMNS = [
    "price_change_30",
    "price_change_90",
    "percent_30_day_change_bin",
    "vola_score_90",
    "vola_score_30",
    "avg_volatility",
]

# The issuer attributes cross-tabulated against the label.
ISSUER_ATTRIBUTES = [
    "social_sentiment",
    "category",
    "github_status",
    "WhitePaperAvailability",
    "RoadmapAvailability",
    "ProductStatus",
    "TokenFunction",
    "PartnershipTraction",
    "UseCaseAssessment",
    "algorithm",
]

QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


# --------------------------------------------------------------------------
# DataFrame-level building blocks
# --------------------------------------------------------------------------


def with_volatility_labels(
    df: DataFrame,
    cutoff: float = LARGE_MOVE_CUTOFF,
    edges_90=BAND_EDGES_90,
    edges_30=BAND_EDGES_30,
) -> DataFrame:
    """Add the two change ratios, the large-move flag, both bands and the label."""
    return (
        df.withColumn("price_change_30", change_ratio("PriceMovement_Price_30day", "price_usd"))
        .withColumn("price_change_90", change_ratio("PriceMovement_Price_90day", "price_usd"))
        .withColumn("percent_30_day_change_bin", large_move_flag("price_change_30", cutoff))
        .withColumn("vola_score_90", volatility_band("price_change_90", edges_90))
        .withColumn("vola_score_30", volatility_band("price_change_30", edges_30))
        .withColumn("avg_volatility", volatility_label("vola_score_90", "vola_score_30"))
    )


def encode_categories(df: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Replace the category texts by their dictionary codes (-1 for missing)."""
    return encode_with_dictionary(df, stored_dictionary(df, columns), columns)


def stored_dictionary(df: DataFrame, columns=CATEGORY_COLUMNS, path: str | None = None) -> DataFrame:
    """The code dictionary of ``columns``, written once so that each column's join reads its own part."""
    path = path or fresh_dir(df.sparkSession, "category_dictionary")
    return write_table(build_dictionary(df, columns), path, ["column_name"])


def features_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """The labelled snapshot feature table (market cap in the reference coin,
    change ratios, flag, bands, label and the coded algorithm)."""
    coded = encode_categories(snapshot, ["algorithm"])
    labelled = with_volatility_labels(coded)
    return labelled.select(
        "symbol",
        "available_supply",
        "price_usd",
        "price_btc",
        "volume_usd_24h",
        "market_cap_usd",
        (F.col("available_supply") * F.col("price_btc")).alias("coin_market_cap"),
        "total_supply",
        "max_supply",
        "algorithm",
        "percent_30_day_change_bin",
        "price_change_90",
        "price_change_30",
        "vola_score_90",
        "vola_score_30",
        "avg_volatility",
    )


def current_snapshot(snapshot: DataFrame) -> DataFrame:
    """One row per symbol: the latest capture; ``n_captures`` counts distinct rows."""
    distinct = snapshot.distinct()
    payload = [c for c in SNAPSHOT_COLUMNS if c not in ("symbol", "captured_at")]
    latest = latest_per_key(
        distinct,
        ["symbol"],
        ["captured_at"],
        payload,
        extra_aggs=[F.count(F.lit(1)).alias("n_captures")],
    )
    return latest.select(*SNAPSHOT_COLUMNS, "n_captures")


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def ingest_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw snapshot under its declared schema and write the clean table.

    Rows without a symbol go to ``<out>/quarantine``; every other row, repeats
    included, goes to ``<out>/snapshot``. Reruns replace both tables.
    Returns the clean table as stored.
    """
    out = run_dir(spark, "ingest_snapshot", out_dir)
    return store_snapshot(read_snapshot_raw(spark, table_path(data_dir, SNAPSHOT_TABLE)), out)


def store_snapshot(raw: DataFrame, out: str) -> DataFrame:
    """Writes the rows with a symbol, and those without one apart; returns the former."""
    write_table(raw.where(F.col("symbol").isNull()).withColumn("reason", F.lit("null symbol")), f"{out}/quarantine")
    return write_table(raw.where(F.col("symbol").isNotNull()), f"{out}/snapshot")


def latest_snapshot_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent capture of every asset, with its number of distinct captures."""
    return current_snapshot(read_snapshot(spark, data_dir))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code dictionary of the twelve category columns (``column_name, value, code``)."""
    return build_dictionary(read_snapshot(spark, data_dir), CATEGORY_COLUMNS)


def encode_snapshot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row with its twelve category texts replaced by codes."""
    snap = read_snapshot(spark, data_dir).select("symbol", "captured_at", *CATEGORY_COLUMNS)
    return encode_categories(snap)


def encode_categories_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original quirk: ``algorithm`` coded from the already coded proof type.

    ``algorithm`` is the rank of the row's proof-type code among the distinct
    proof-type codes, -1 included, so it is never -1.
    """
    snap = read_snapshot(spark, data_dir).select("symbol", "captured_at", "proof_type")
    coded = encode_categories(snap, ["proof_type"])
    return encode_categories(coded.withColumn("algorithm", F.col("proof_type")), ["algorithm"])


def volatility_labels(spark: SparkSession, data_dir: str, cutoff: float = LARGE_MOVE_CUTOFF) -> DataFrame:
    """Change ratios, large-move flag, both bands and the 1-5 label of every snapshot row."""
    snap = read_snapshot(spark, data_dir).select(
        "symbol", "captured_at", "price_usd", "PriceMovement_Price_30day", "PriceMovement_Price_90day"
    )
    return with_volatility_labels(snap, cutoff).select("symbol", "captured_at", *LABEL_COLUMNS)


def snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded and labelled snapshot feature table."""
    return features_from_snapshot(read_snapshot(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per volatility label 1..5 (always five rows) and their share."""
    labels = volatility_labels(spark, data_dir)
    counts = labels.groupBy("avg_volatility").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, 6).select(F.col("id").cast("int").alias("avg_volatility"))
    filled = grid.join(counts, "avg_volatility", "left").select(
        "avg_volatility", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows")
    )
    total = F.sum("n_rows").over(_whole())
    return filled.select(
        "avg_volatility",
        "n_rows",
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("n_rows") / total).alias("share"),
    )


def volatility_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (30-day band, 90-day band) pair, all 25 pairs present."""
    labels = volatility_labels(spark, data_dir)
    counts = labels.groupBy("vola_score_30", "vola_score_90").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(25).select(
        (F.floor(F.col("id") / 5) + 1).cast("int").alias("vola_score_30"),
        (F.col("id") % 5 + 1).cast("int").alias("vola_score_90"),
    )
    return grid.join(counts, ["vola_score_30", "vola_score_90"], "left").select(
        "vola_score_30",
        "vola_score_90",
        volatility_label("vola_score_90", "vola_score_30").alias("avg_volatility"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"),
    )


def large_move_assets(spark: SparkSession, data_dir: str, cutoff: float = LARGE_MOVE_CUTOFF) -> DataFrame:
    """Assets whose 30-day ratio is strictly above ``cutoff``, most extreme first."""
    labels = volatility_labels(spark, data_dir, cutoff).where(F.col("percent_30_day_change_bin") == 1)
    distinct = labels.groupBy("symbol", "captured_at", "price_change_30").agg(
        F.max("avg_volatility").alias("avg_volatility")
    )
    numbered = number_in_order(
        distinct, [F.col("price_change_30").desc(), F.col("symbol").asc(), F.col("captured_at").asc()]
    )
    return numbered.select(F.col("position").cast("int"), "symbol", "captured_at", "price_change_30", "avg_volatility")


def label_by_issuer_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (issuer attribute, exact text, volatility label); null is its own group."""
    snap = read_snapshot(spark, data_dir)
    labelled = with_volatility_labels(snap).select("avg_volatility", *ISSUER_ATTRIBUTES)
    long = labelled.unpivot(["avg_volatility"], ISSUER_ATTRIBUTES, "attribute", "value")
    return long.groupBy("attribute", "value", "avg_volatility").agg(F.count(F.lit(1)).alias("n_rows"))


def approx_change_ratio_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the finite 30- and 90-day change ratios.

    ``percentile_approx`` merges per-partition sketches, so this is one
    partial aggregate; ``accuracy`` 10,000 bounds the rank error by N/10,000.
    """
    labels = volatility_labels(spark, data_dir).select("price_change_30", "price_change_90")
    long = labels.unpivot([], ["price_change_30", "price_change_90"], "measure", "value").where(is_finite("value"))
    return _quantile_rows(long, "measure", accuracy)


def _quantile_rows(long: DataFrame, group: str, accuracy: int) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = long.groupBy(group).agg(
        F.percentile_approx("value", qs, accuracy).alias("_v"), F.count(F.lit(1)).alias("n_values")
    )
    return agg.select(
        group,
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_i", "_qv"),
        "n_values",
    ).select(group, F.col("_qv.q").alias("q"), F.col("_qv.value").alias("value"), "n_values")


def _whole():
    from pyspark.sql import Window

    return Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return
# --------------------------------------------------------------------------

_SNAP_COLS = ", ".join(SNAPSHOT_COLUMNS)

# Distinct captures tied at the latest time: the job keeps the greatest row,
# comparing the remaining columns in table order with missing values lowest.
_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in SNAPSHOT_COLUMNS if c not in ("symbol", "captured_at"))

INGEST_SNAPSHOT_SQL = _q.with_ctes(_q.SNAP_CTE, body=f"SELECT {_SNAP_COLS} FROM snap_k")

LATEST_SNAPSHOT_PER_ASSET_SQL = _q.with_ctes(
    _q.SNAP_CTE,
    "d AS (SELECT DISTINCT * FROM snap_k)",
    f"r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY captured_at DESC, {_TIE_ORDER}) AS rn, "
    "count(*) OVER (PARTITION BY symbol) AS n_captures FROM d)",
    body=f"SELECT {_SNAP_COLS}, n_captures FROM r WHERE rn = 1",
)

CATEGORY_DICTIONARY_SQL = _q.with_ctes(_q.SNAP_CTE, _q.DICT_CTE, body="SELECT column_name, value, code FROM dict")

ENCODE_SNAPSHOT_CATEGORIES_SQL = _q.with_ctes(
    _q.SNAP_CTE,
    _q.DICT_CTE,
    body="SELECT s.symbol, s.captured_at, "
    + ", ".join(f"CAST({_q.coded(c)} AS INTEGER) AS {c}" for c in CATEGORY_COLUMNS)
    + " FROM snap_k s",
)

ENCODE_CATEGORIES_AS_WRITTEN_SQL = _q.with_ctes(
    _q.SNAP_CTE,
    _q.DICT_CTE,
    f"e AS (SELECT s.symbol, s.captured_at, CAST({_q.coded('proof_type')} AS INTEGER) AS proof_type FROM snap_k s)",
    "codes AS (SELECT proof_type, CAST(row_number() OVER (ORDER BY proof_type) - 1 AS INTEGER) AS algorithm "
    "FROM (SELECT DISTINCT proof_type FROM e))",
    body="SELECT e.symbol, e.captured_at, e.proof_type, codes.algorithm FROM e JOIN codes USING (proof_type)",
)

_LABEL_COLS = ", ".join(LABEL_COLUMNS)

VOLATILITY_LABELS_SQL = _q.with_ctes(
    _q.SNAP_CTE, _q.LABELS_CTE, body=f"SELECT symbol, captured_at, {_LABEL_COLS} FROM labels"
)

SNAPSHOT_FEATURES_BODY = (
    "SELECT s.symbol, s.available_supply, s.price_usd, s.price_btc, s.volume_usd_24h, s.market_cap_usd, "
    "s.available_supply * s.price_btc AS coin_market_cap, s.total_supply, s.max_supply, "
    f"CAST({_q.coded('algorithm')} AS INTEGER) AS algorithm, s.percent_30_day_change_bin, s.price_change_90, "
    "s.price_change_30, s.vola_score_90, s.vola_score_30, s.avg_volatility FROM labels s"
)
SNAPSHOT_FEATURES_SQL = _q.with_ctes(_q.SNAP_CTE, _q.LABELS_CTE, _q.DICT_CTE, body=SNAPSHOT_FEATURES_BODY)

LABEL_DISTRIBUTION_SQL = _q.with_ctes(
    _q.SNAP_CTE,
    _q.LABELS_CTE,
    "g AS (SELECT CAST(range AS INTEGER) AS avg_volatility FROM range(1, 6))",
    "c AS (SELECT g.avg_volatility, CAST(count(l.avg_volatility) AS BIGINT) AS n_rows FROM g "
    "LEFT JOIN labels l ON l.avg_volatility = g.avg_volatility GROUP BY g.avg_volatility)",
    body="SELECT avg_volatility, n_rows, CASE WHEN sum(n_rows) OVER () = 0 THEN 0.0 "
    "ELSE n_rows / sum(n_rows) OVER () END AS share FROM c",
)

VOLATILITY_BAND_TRANSITIONS_SQL = _q.with_ctes(
    _q.SNAP_CTE,
    _q.LABELS_CTE,
    "g AS (SELECT CAST(a.range AS INTEGER) AS vola_score_30, CAST(b.range AS INTEGER) AS vola_score_90 "
    "FROM range(1, 6) a, range(1, 6) b)",
    body="SELECT g.vola_score_30, g.vola_score_90, "
    "CAST(round_even((g.vola_score_90 + g.vola_score_30) / 2.0, 0) AS INTEGER) AS avg_volatility, "
    "CAST(count(l.symbol) AS BIGINT) AS n_rows FROM g LEFT JOIN labels l "
    "ON l.vola_score_30 = g.vola_score_30 AND l.vola_score_90 = g.vola_score_90 "
    "GROUP BY g.vola_score_30, g.vola_score_90",
)

LARGE_MOVE_ASSETS_SQL = _q.with_ctes(
    _q.SNAP_CTE,
    _q.LABELS_CTE,
    "d AS (SELECT symbol, captured_at, price_change_30, max(avg_volatility) AS avg_volatility FROM labels "
    "WHERE percent_30_day_change_bin = 1 GROUP BY symbol, captured_at, price_change_30)",
    body="SELECT CAST(row_number() OVER (ORDER BY price_change_30 DESC, symbol, captured_at) AS INTEGER) AS position, "
    "symbol, captured_at, price_change_30, avg_volatility FROM d",
)

LABEL_BY_ISSUER_ATTRIBUTE_SQL = _q.with_ctes(
    _q.SNAP_CTE,
    _q.LABELS_CTE,
    body=" UNION ALL ".join(
        f"SELECT '{a}' AS attribute, {a} AS value, avg_volatility, CAST(count(*) AS BIGINT) AS n_rows "
        f"FROM labels GROUP BY {a}, avg_volatility"
        for a in ISSUER_ATTRIBUTES
    ),
)
