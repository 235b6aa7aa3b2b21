"""Declared schemas of the three raw inputs."""

from pyspark.sql import types as T

SNAPSHOT_DOUBLE_COLUMNS = [
    "available_supply",
    "total_supply",
    "max_supply",
    "price_usd",
    "price_btc",
    "volume_usd_24h",
    "market_cap_usd",
    "PriceMovement_Price_30day",
    "PriceMovement_Price_90day",
]

# The twelve text columns of the snapshot that are coded as categories.
CATEGORY_COLUMNS = [
    "proof_type",
    "algorithm",
    "start_date",
    "social_sentiment",
    "category",
    "github_status",
    "WhitePaperAvailability",
    "RoadmapAvailability",
    "ProductStatus",
    "TokenFunction",
    "PartnershipTraction",
    "UseCaseAssessment",
]

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in SNAPSHOT_DOUBLE_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in CATEGORY_COLUMNS]
    + [T.StructField("captured_at", T.TimestampType())]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

STOCK_DOUBLE_COLUMNS = [c for c in SNAPSHOT_DOUBLE_COLUMNS if c not in ("max_supply", "price_btc")]
STOCK_CATEGORY_COLUMNS = ["sector", "exchange", "listing_status", "country", "social_sentiment"]
STOCK_SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in STOCK_DOUBLE_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in STOCK_CATEGORY_COLUMNS]
    + [T.StructField("captured_at", T.TimestampType())]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("obs_ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# The metrics sheet keeps its 24 columns by position, all as text. Blank
# header cells carry positional names (_c0, _c2, _c3, _c17, _c21).
METRICS_SHEET_COLUMNS = [
    "_c0", "rank", "_c2", "_c3", "price_usd", "market_cap_usd", "return_7d",
    "return_30d", "return_90d", "return_1y", "volatility_30d", "volatility_90d",
    "beta", "alpha", "var_95", "cvar_95", "sortino_ratio", "_c17",
    "calmar_ratio", "skewness", "kurtosis", "_c21", "mdd_days", "as_of",
]
METRICS_SHEET_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in METRICS_SHEET_COLUMNS])

# Positions kept from the sheet and the names they get.
METRICS_KEPT = {0: "id", 2: "name", 3: "symbol", 17: "sharpe_ratio", 21: "mdd"}

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("sharpe_ratio", T.DoubleType()),
        T.StructField("mdd", T.DoubleType()),
    ]
)

# A price file without times: one line for each price, oldest first.
PRICE_FILE_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("value", T.DoubleType())])
