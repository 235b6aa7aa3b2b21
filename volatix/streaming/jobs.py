"""Structured Streaming jobs over the price feed and the snapshot captures.

Each job reads its table as a file stream, processes whatever is available
(``trigger(availableNow=True)``) and returns its sink read back. Progress is
kept in a checkpoint folder under the job's output folder, so a stopped job
restarted with the same folders resumes where it stopped.

Exactly-once output comes from two patterns:

* append-style sinks are written per micro-batch into ``batch=<id>`` folders
  with overwrite, so a replayed batch replaces its own output;
* keyed result tables are ``BucketedTable``s that log the batches they have,
  so a replayed batch is skipped, and a batch rewrites only what it touches.

Late rows change earlier results: ``rolling_store`` works out again only the
months whose windows they reach, and daily closes only the days they fall on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volatix.functions.numeric import empty_to_null, nan_to_null
from volatix.functions.volatility import utc_date
from volatix.plans import sql_views as _q
from volatix.plans.history import (
    DAILY_CLOSE_HISTORY_SQL,
    DEDUPE_PRICE_HISTORY_SQL,
    HISTORY_PROFILE_SQL,
    INGEST_PRICE_HISTORY_SQL,
    ROLLING_PRICE_STDDEV_SQL,
    daily_closes,
)
from volatix.plans.maintenance import (
    UPSERT_SNAPSHOT_CURRENT_SQL,
    current_snapshot_view,
    history_store,
    history_table_view,
    history_versions,
    merge_history_versions,
    snapshot_store,
    snapshot_versions,
    upsert_snapshot_versions,
)
from volatix.plans.snapshot import LABEL_COLUMNS, VOLATILITY_LABELS_SQL, with_volatility_labels
from volatix.session import job_dir
from volatix.sources.buckets import BucketedTable, replacing
from volatix.sources.readers import HISTORY_TABLE, SNAPSHOT_TABLE
from volatix.sources.sinks import write_table
from volatix.sources.schemas import (
    CATEGORY_COLUMNS,
    HISTORY_SCHEMA,
    SNAPSHOT_DOUBLE_COLUMNS,
    SNAPSHOT_SCHEMA,
)
from volatix.streaming.rolling_store import RollingStore

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("n_obs", T.LongType()),
    ]
)
DAILY_STATS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("avg_value", T.DoubleType()),
    ]
)


# --------------------------------------------------------------------------
# Sources and sink helpers
# --------------------------------------------------------------------------


def stream_table(
    spark: SparkSession, data_dir: str, table: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """``<data_dir>/<table>.parquet`` as a file stream, whether it is one file or a folder."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet"):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)
    return reader.parquet(path)


def clean_history_stream(df: DataFrame) -> DataFrame:
    return df.select("symbol", "obs_ts", nan_to_null("value").alias("value"), "ingested_at", "seq")


def clean_snapshot_stream(df: DataFrame) -> DataFrame:
    return df.select(
        empty_to_null("symbol").alias("symbol"),
        *[nan_to_null(c).alias(c) for c in SNAPSHOT_DOUBLE_COLUMNS],
        *[empty_to_null(c).alias(c) for c in CATEGORY_COLUMNS],
        "captured_at",
    )


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<root>/batch=<id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All micro-batch folders under ``root`` (empty table if none yet)."""
    try:
        return spark.read.schema(schema).parquet(f"{root}/batch=*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def run_to_end(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], name: str | None = None
) -> None:
    """Process every available input with ``handler`` per micro-batch, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()


def _month(day: str) -> Column:
    return F.substring(F.col(day).cast("string"), 1, 7)


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("symbol").isNotNull() & F.col("obs_ts").isNotNull())


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def stream_ingest_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Continuous ingest of the feed: clean rows and quarantined rows (with a
    reason) land in per-batch folders; a restart resumes from the checkpoint."""
    root = job_dir(spark, "stream_ingest_history", out_dir, data_dir)
    source = clean_history_stream(stream_table(spark, data_dir, HISTORY_TABLE, HISTORY_SCHEMA, max_files))

    def handle(batch: DataFrame, batch_id: int) -> None:
        reason = (
            F.when(F.col("symbol").isNull() & F.col("obs_ts").isNull(), F.lit("null symbol and obs_ts"))
            .when(F.col("symbol").isNull(), F.lit("null symbol"))
            .when(F.col("obs_ts").isNull(), F.lit("null obs_ts"))
        )
        tagged = batch.withColumn("reason", reason)
        write_batch(tagged.where(F.col("reason").isNotNull()), f"{root}/quarantine", batch_id)
        write_batch(tagged.where(F.col("reason").isNull()).drop("reason"), f"{root}/clean", batch_id)

    run_to_end(source, f"{root}/_checkpoint", handle)
    return read_batches(spark, f"{root}/clean", HISTORY_SCHEMA)


def stream_history_dedupe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """A current-price table kept up to date from the feed: each batch is merged
    by (symbol, obs_ts), latest ingested_at then larger seq winning."""
    root = job_dir(spark, "stream_history_dedupe", out_dir, data_dir)
    table = history_store(spark, f"{root}/current")
    source = _keyed(clean_history_stream(stream_table(spark, data_dir, HISTORY_TABLE, HISTORY_SCHEMA, max_files)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(history_versions(batch), merge_history_versions, f"stream-{batch_id}")

    run_to_end(source, f"{root}/_checkpoint", handle)
    return history_table_view(table.read())


def _rolling_store(spark: SparkSession, data_dir: str, root: str, max_files: int | None) -> RollingStore:
    """Rolling deviations of the whole feed, up to date with all input that has arrived."""
    store = RollingStore(spark, f"{root}/rolling")
    source = _keyed(clean_history_stream(stream_table(spark, data_dir, HISTORY_TABLE, HISTORY_SCHEMA, max_files)))
    run_to_end(source, f"{root}/_checkpoint", lambda batch, batch_id: store.add(batch, f"stream-{batch_id}"))
    return store


def stream_history_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Each asset's price profile kept current while the feed streams in; late
    rows are placed by obs_ts, then seq, so the final table equals the batch profile."""
    return _rolling_store(spark, data_dir, job_dir(spark, "stream_history_profile", out_dir, data_dir), max_files).profile()


def stream_rolling_volatility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Each observation's 10-row rolling deviation within its asset; a late row
    corrects the windows that it falls into."""
    return _rolling_store(spark, data_dir, job_dir(spark, "stream_rolling_volatility", out_dir, data_dir), max_files).rows.read()


def stream_daily_close(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Daily open/high/low/close per asset from the feed; a day is worked out
    again whenever a late or restated price for it arrives."""
    root = job_dir(spark, "stream_daily_close", out_dir, data_dir)
    prices = history_store(spark, f"{root}/prices")
    closes = BucketedTable(spark, f"{root}/closes", DAILY_SCHEMA, ["symbol"], _month("obs_date"))
    source = _keyed(clean_history_stream(stream_table(spark, data_dir, HISTORY_TABLE, HISTORY_SCHEMA, max_files)))
    day = ["symbol", "obs_date"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        prices.merge(history_versions(batch), merge_history_versions, f"stream-{batch_id}")
        days = batch.select("symbol", utc_date("obs_ts").alias("obs_date"))
        touched = days.distinct()
        known = prices.read_touched(batch).withColumn("obs_date", utc_date("obs_ts")).join(touched, day, "left_semi")
        # A day whose only price was withdrawn has no row any more, so touched days go first.
        renewed = lambda old, rows: old.join(touched, day, "left_anti").unionByName(rows)
        closes.merge(daily_closes(known), renewed, f"stream-{batch_id}", within=days)

    run_to_end(source, f"{root}/_checkpoint", handle)
    return closes.read()


def stream_daily_stats_on_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files: int | None = None,
    late_after_seconds: int = 3 * 86_400,
) -> DataFrame:
    """Per-asset daily statistics from the stream, leaving out rows that arrive
    more than ``late_after_seconds`` after their time; those go to a late sink.

    The statistics are a streaming aggregation held in Spark's state store;
    each micro-batch's updated groups replace their rows in the result table.
    """
    root = job_dir(spark, "stream_daily_stats_on_time", out_dir, data_dir)
    table = BucketedTable(spark, f"{root}/result", DAILY_STATS_SCHEMA, ["symbol"], _month("obs_date"))
    source = _keyed(clean_history_stream(stream_table(spark, data_dir, HISTORY_TABLE, HISTORY_SCHEMA, max_files)))
    delay = F.unix_micros("ingested_at") - F.unix_micros("obs_ts")
    late = delay > F.lit(late_after_seconds * 1_000_000)

    def late_rows(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/late", batch_id)

    run_to_end(source.where(late), f"{root}/_checkpoint_late", late_rows)

    stats = (
        source.where(~late)
        .withColumn("obs_date", utc_date("obs_ts"))
        .groupBy("symbol", "obs_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("avg_value"),
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Stored first: each look at ``batch`` would run the aggregation again.
        changes = write_table(batch.select(DAILY_STATS_SCHEMA.names), f"{root}/changes/batch={batch_id}")
        table.merge(changes, replacing(["symbol", "obs_date"]), f"stream-{batch_id}")

    writer = (
        stats.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{root}/_checkpoint_stats")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return table.read()


def stream_snapshot_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The current-snapshot table kept up to date from streamed captures; the
    latest captured_at wins whatever the arrival order."""
    root = job_dir(spark, "stream_snapshot_upsert", out_dir, data_dir)
    table = snapshot_store(spark, f"{root}/current")
    source = clean_snapshot_stream(stream_table(spark, data_dir, SNAPSHOT_TABLE, SNAPSHOT_SCHEMA, max_files))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("symbol").isNull()), f"{root}/quarantine", batch_id)
        keyed = snapshot_versions(batch.where(F.col("symbol").isNotNull()))
        table.merge(keyed, upsert_snapshot_versions, f"stream-{batch_id}")

    run_to_end(source, f"{root}/_checkpoint", handle)
    return current_snapshot_view(table.read())


def stream_volatility_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Volatility bands and label of every streamed capture, written through
    Spark's exactly-once file sink."""
    root = job_dir(spark, "stream_volatility_labels", out_dir, data_dir)
    source = clean_snapshot_stream(stream_table(spark, data_dir, SNAPSHOT_TABLE, SNAPSHOT_SCHEMA, max_files))
    labelled = with_volatility_labels(source.where(F.col("symbol").isNotNull())).select(
        "symbol", "captured_at", *LABEL_COLUMNS
    )
    query = (
        labelled.writeStream.format("parquet")
        .option("path", f"{root}/labels")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/labels")



# --------------------------------------------------------------------------
# Reference SQL (DuckDB): once all input is consumed each stream's sink
# equals the whole-table result of its batch counterpart
# --------------------------------------------------------------------------

STREAM_INGEST_HISTORY_SQL = INGEST_PRICE_HISTORY_SQL
STREAM_HISTORY_DEDUPE_SQL = DEDUPE_PRICE_HISTORY_SQL
STREAM_HISTORY_PROFILE_SQL = HISTORY_PROFILE_SQL
STREAM_DAILY_CLOSE_SQL = DAILY_CLOSE_HISTORY_SQL
STREAM_ROLLING_VOLATILITY_SQL = ROLLING_PRICE_STDDEV_SQL
STREAM_SNAPSHOT_UPSERT_SQL = UPSERT_SNAPSHOT_CURRENT_SQL
STREAM_VOLATILITY_LABELS_SQL = VOLATILITY_LABELS_SQL
STREAM_DAILY_STATS_ON_TIME_SQL = _q.with_ctes(
    _q.HIST_CTE,
    "k AS (SELECT symbol, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date, value FROM hist_k "
    "WHERE epoch_us(ingested_at) - epoch_us(obs_ts) <= 259200000000)",
    body="SELECT symbol, obs_date, CAST(count(*) AS BIGINT) AS n_rows, min(value) AS min_value, max(value) AS max_value, "
    "avg(value) AS avg_value FROM k GROUP BY symbol, obs_date",
)
