"""Table maintenance: merging history increments and upserting snapshot runs.

Both tables are ``BucketedTable``s: each merge rewrites the buckets that its
rows touch and commits them under the id of the batch it applied. Replaying a
committed batch is a no-op, and a merge that stops before its commit leaves the
table as it was, so every step can simply be rerun.

The stored tables carry the set of source row identities per key (``seqs``
for the history, ``row_ids`` for the snapshot), so version counts stay exact
when the same batch, or rows of it, arrive twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volatix.plans import sql_views as _q
from volatix.functions.volatility import utc_date, utc_month
from volatix.plans.history import DEDUPE_PRICE_HISTORY_SQL
from volatix.session import job_dir
from volatix.sources.buckets import BucketedTable
from volatix.sources.readers import read_history, read_snapshot
from volatix.sources.schemas import HISTORY_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

HISTORY_STORE_SCHEMA = T.StructType(
    [*HISTORY_SCHEMA.fields, T.StructField("seqs", T.ArrayType(T.LongType()))]
)
SNAPSHOT_STORE_SCHEMA = T.StructType(
    [*SNAPSHOT_SCHEMA.fields, T.StructField("row_ids", T.ArrayType(T.StringType()))]
)
CURRENT_SNAPSHOT_COLUMNS = [
    "symbol",
    "price_usd",
    "market_cap_usd",
    "PriceMovement_Price_30day",
    "PriceMovement_Price_90day",
    "captured_at",
    "n_captures",
]


def _ts(value: str) -> F.Column:
    """A UTC instant as a timestamp literal, independent of the session zone."""
    dt = datetime.fromisoformat(value.replace("Z", "+00:00")).astimezone(timezone.utc)
    micros = int(dt.timestamp()) * 1_000_000 + dt.microsecond
    return F.timestamp_micros(F.lit(micros))


# --------------------------------------------------------------------------
# History: (symbol, obs_ts) -> latest version, with the set of seq seen
# --------------------------------------------------------------------------


def history_store(spark: SparkSession, root: str) -> BucketedTable:
    """The stored history, by month, since new prices are mostly recent ones, and with each asset's day in one place."""
    return BucketedTable(spark, root, HISTORY_STORE_SCHEMA, ["symbol", utc_date("obs_ts")], utc_month("obs_ts"))


def history_versions(rows: DataFrame) -> DataFrame:
    """Raw history rows in store form: each row its own one-element seq set."""
    return rows.select(*[f.name for f in HISTORY_SCHEMA.fields], F.array(F.col("seq")).alias("seqs"))


def merge_history_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Combine stored and incoming versions: latest ingested_at, then larger
    seq wins per key; the seq sets are united."""
    both = stored.unionByName(incoming)
    agg = both.groupBy("symbol", "obs_ts").agg(
        F.max(F.struct("ingested_at", "seq", "value")).alias("_w"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seqs")))).alias("seqs"),
    )
    return agg.select(
        "symbol", "obs_ts", F.col("_w.value").alias("value"), F.col("_w.ingested_at").alias("ingested_at"),
        F.col("_w.seq").alias("seq"), "seqs",
    )


def history_table_view(stored: DataFrame) -> DataFrame:
    return stored.select("symbol", "obs_ts", "value", "ingested_at", "seq", F.size("seqs").cast("long").alias("n_versions"))


def batch_id(rows: DataFrame) -> str:
    """A name for a batch made from its rows, so only an equal batch is skipped."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    n, total = rows.agg(F.count(F.lit(1)), digest).first()
    return f"{n}-{total or 0}"


def merge_history_increment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_at: str = "2024-07-01T00:00:00Z",
) -> DataFrame:
    """Store the history ingested before ``split_at`` deduplicated, then merge the
    rest into it by (symbol, obs_ts). Rerunning either step changes nothing."""
    root = job_dir(spark, "merge_history_increment", out_dir, data_dir)
    table = history_store(spark, f"{root}/history")
    history = read_history(spark, data_dir)
    cut = _ts(split_at)
    first = history.where(F.col("ingested_at") < cut)
    second = history.where(F.col("ingested_at") >= cut)
    for rows in (first, second):
        table.merge(history_versions(rows), merge_history_versions, batch_id(rows))
    return history_table_view(table.read())


# --------------------------------------------------------------------------
# Snapshot: symbol -> latest capture, with the set of distinct rows seen
# --------------------------------------------------------------------------


def snapshot_store(spark: SparkSession, root: str) -> BucketedTable:
    return BucketedTable(spark, root, SNAPSHOT_STORE_SCHEMA, ["symbol"])


def snapshot_versions(rows: DataFrame) -> DataFrame:
    """Snapshot rows in store form, each with the identity of its full content."""
    # JSON keeps only milliseconds of a time, so the microseconds go along.
    content = F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS], F.unix_micros("captured_at").alias("_micros"))
    identity = F.sha2(F.to_json(content), 256)
    return rows.select(*SNAPSHOT_COLUMNS, F.array(identity).alias("row_ids"))


def upsert_snapshot_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Latest captured_at wins per symbol; distinct row identities are united."""
    both = stored.unionByName(incoming)
    payload = [c for c in SNAPSHOT_COLUMNS if c not in ("symbol", "captured_at")]
    agg = both.groupBy("symbol").agg(
        F.max(F.struct("captured_at", *payload)).alias("_w"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("row_ids")))).alias("row_ids"),
    )
    return agg.select("symbol", *[F.col(f"_w.{c}").alias(c) for c in SNAPSHOT_COLUMNS if c != "symbol"], "row_ids").select(
        *SNAPSHOT_COLUMNS, "row_ids"
    )


def current_snapshot_view(stored: DataFrame) -> DataFrame:
    return stored.withColumn("n_captures", F.size("row_ids").cast("long")).select(*CURRENT_SNAPSHOT_COLUMNS)


def upsert_snapshot_current(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_at: str = "2025-01-01T07:00:00Z",
) -> DataFrame:
    """Write the captures before ``split_at`` as the current table, then upsert
    the later captures by symbol. No symbol is ever deleted; reruns are no-ops."""
    root = job_dir(spark, "upsert_snapshot_current", out_dir, data_dir)
    table = snapshot_store(spark, f"{root}/current")
    snap = read_snapshot(spark, data_dir)
    cut = _ts(split_at)
    for rows in (snap.where(F.col("captured_at") < cut), snap.where(F.col("captured_at") >= cut)):
        table.merge(snapshot_versions(rows), upsert_snapshot_versions, batch_id(rows))
    return current_snapshot_view(table.read())


# --------------------------------------------------------------------------
# Reference SQL (DuckDB): the merged tables equal the whole-table results
# --------------------------------------------------------------------------

MERGE_HISTORY_INCREMENT_SQL = DEDUPE_PRICE_HISTORY_SQL

UPSERT_SNAPSHOT_CURRENT_SQL = _q.with_ctes(
    _q.SNAP_CTE,
    "d AS (SELECT DISTINCT * FROM snap_k)",
    "r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY captured_at DESC) AS rn, "
    "count(*) OVER (PARTITION BY symbol) AS n_captures FROM d)",
    body="SELECT " + ", ".join(CURRENT_SNAPSHOT_COLUMNS) + " FROM r WHERE rn = 1",
)
