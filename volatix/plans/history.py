"""Price-history jobs: ingest, deduplication, rolling deviation and profiles.

The history is the large table and one asset may hold a large share of it.
Every per-asset computation here is either a partial aggregate (combined on
the map side before the shuffle) or runs over time chunks of hot assets with
a halo of preceding rows (``operators.rolling``), so no asset is ever
processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volatix.functions.numeric import is_finite, safe_divide
from volatix.functions.volatility import utc_date
from volatix.operators.latest import latest_per_key
from volatix.operators.positions import top_k_in_order
from volatix.plans import sql_views as _q
from volatix.operators.rolling import CHUNK, chunks_and_tasks, rolling_stddev, sequence_chunks, time_chunks
from volatix.operators.sampling import sampled_mean_stddev
from volatix.session import run_dir, table_path
from volatix.sources.csv_files import read_csv_rows, set_aside
from volatix.sources.readers import HISTORY_TABLE, read_history, read_history_raw
from volatix.sources.schemas import PRICE_FILE_SCHEMA
from volatix.sources.sinks import write_table

WINDOW_ROWS = 10
HOT_ASSET_ROWS = 1_000_000
PROFILE_COLUMNS = ["symbol", "std_dev", "max_value", "min_value", "avg_value", "percent_sd", "value_volatility_score"]
QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
DAY_MICROS = 86_400_000_000


# --------------------------------------------------------------------------
# DataFrame-level building blocks
# --------------------------------------------------------------------------


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per (symbol, obs_ts): the version with the latest ingested_at,
    then the larger seq; ``n_versions`` counts distinct seq."""
    latest = latest_per_key(
        history,
        ["symbol", "obs_ts"],
        ["ingested_at", "seq"],
        ["value"],
        extra_aggs=[F.count_distinct("seq").alias("n_versions")],
    )
    return latest.select("symbol", "obs_ts", "value", "ingested_at", "seq", "n_versions")


def rolling_by_asset(
    history: DataFrame, width: int = WINDOW_ROWS, hot_rows: int = HOT_ASSET_ROWS
) -> DataFrame:
    """Every row with ``rolling_std`` and ``window_rows`` over the ``width``
    rows ending at it within its asset, ordered by obs_ts then seq."""
    chunked, n_tasks = chunks_and_tasks(history, ["symbol"], "obs_ts", hot_rows, "seq")
    return rolling_stddev(chunked, ["symbol"], ["obs_ts", "seq"], "value", width, n_tasks=n_tasks)


def profile_from_rolled(rolled: DataFrame, std_source: str = "rolling_std", n_rows: bool = False) -> DataFrame:
    """Per-asset price range, mean, mean rolling deviation and relative measures; with ``n_rows`` also the number of rows."""
    agg = rolled.groupBy("symbol").agg(
        F.avg(std_source).alias("std_dev"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        F.avg("value").alias("avg_value"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return with_relative_measures(agg, ("n_rows",) if n_rows else ())


def with_relative_measures(agg: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add percent_sd and value_volatility_score (guarded divisions by the mean)."""
    return agg.select(
        "symbol",
        *extra,
        "std_dev",
        "max_value",
        "min_value",
        "avg_value",
        safe_divide("std_dev", "avg_value").alias("percent_sd"),
        safe_divide(F.col("max_value") - F.col("min_value"), F.col("avg_value")).alias("value_volatility_score"),
    )


def profile_history(history: DataFrame, hot_rows: int = HOT_ASSET_ROWS) -> DataFrame:
    """``history_profile`` over keyed history rows (see the job of that name)."""
    return profile_from_rolled(rolling_by_asset(history, hot_rows=hot_rows))


def seq_chunks(history: DataFrame, per_core: int = 4, most_rows: int = 250_000) -> tuple[int, int]:
    """The width and number of chunks for a whole-feed order on seq: about ``per_core``
    chunks per core of at least 4,096 rows, and more of them once these would hold over
    ``most_rows`` rows, so that what a task has to sort does not grow with the feed."""
    n, low, high = history.agg(F.count(F.lit(1)), F.min("seq"), F.max("seq")).first()
    if low is None:
        return 1 << 16, 1
    cores = history.sparkSession.sparkContext.defaultParallelism
    chunks = max(min(per_core * cores, n // 4096), -(-n // most_rows), 1)
    return -(-(high - low + 1) // chunks), chunks


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def ingest_price_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw history under its declared schema and write the clean table.

    Rows without symbol or obs_ts go to ``<out>/quarantine`` with a reason;
    all others, copies and restatements included, go to ``<out>/history``.
    Each write replaces its folder, so a rerun after a stop leaves exactly one
    copy of every row. Returns the clean table as stored.
    """
    out = run_dir(spark, "ingest_price_history", out_dir)
    return store_history(read_history_raw(spark, table_path(data_dir, HISTORY_TABLE)), out)


def store_history(raw: DataFrame, out: str) -> DataFrame:
    """Writes the rows with a symbol and a time, and the others apart; returns the former."""
    reason = (
        F.when(F.col("symbol").isNull() & F.col("obs_ts").isNull(), F.lit("null symbol and obs_ts"))
        .when(F.col("symbol").isNull(), F.lit("null symbol"))
        .when(F.col("obs_ts").isNull(), F.lit("null obs_ts"))
    )
    write_table(raw.withColumn("reason", reason).where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return write_table(raw.where(F.col("symbol").isNotNull() & F.col("obs_ts").isNotNull()), f"{out}/history")


def dedupe_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current price per (symbol, obs_ts) after re-deliveries and restatements."""
    return dedupe_history(read_history(spark, data_dir))


def rolling_price_stddev(spark: SparkSession, data_dir: str, hot_rows: int = HOT_ASSET_ROWS) -> DataFrame:
    """Every observation with its 10-row rolling population deviation within its asset."""
    rolled = rolling_by_asset(read_history(spark, data_dir).select("symbol", "obs_ts", "seq", "value"), hot_rows=hot_rows)
    return rolled.select("symbol", "obs_ts", "seq", "value", "rolling_std", "window_rows")


def history_profile(spark: SparkSession, data_dir: str, hot_rows: int = HOT_ASSET_ROWS) -> DataFrame:
    """Per asset: highest, lowest and mean price, mean 10-row rolling deviation,
    ``percent_sd`` = std_dev / avg and ``value_volatility_score`` = (max - min) / avg."""
    history = read_history(spark, data_dir).select("symbol", "obs_ts", "seq", "value")
    return profile_history(history, hot_rows)


def history_profile_file_order(spark: SparkSession, data_dir: str, chunk_size: int | None = None) -> DataFrame:
    """``history_profile`` with the rolling window run over the whole feed in seq order.

    This is how the original script computed it: the window crosses assets.
    The whole-feed window is cut into seq chunks with a halo, never one task.
    """
    raw = read_history_raw(spark, table_path(data_dir, HISTORY_TABLE)).select("symbol", "obs_ts", "seq", "value")
    size, n_tasks = (chunk_size, None) if chunk_size else seq_chunks(raw)
    rolled = rolling_stddev(sequence_chunks(raw, "seq", size), [], ["seq"], "value", WINDOW_ROWS, n_tasks=n_tasks)
    keyed = rolled.where(F.col("symbol").isNotNull() & F.col("obs_ts").isNotNull())
    return profile_from_rolled(keyed)


def profile_price_file(spark: SparkSession, path: str, out_dir: str | None = None, hot_rows: int = HOT_ASSET_ROWS) -> DataFrame:
    """``history_profile`` of CSV files with the columns symbol and value, in
    which the order of lines is the only sign of time.

    ``n_rows`` counts an asset's lines. Lines that cannot be read are written to
    ``<out>/quarantine`` with a reason; those without a symbol are left out.
    """
    out = run_dir(spark, "profile_price_file", out_dir)
    lines = set_aside(read_csv_rows(spark, path, PRICE_FILE_SCHEMA), f"{out}/quarantine").where(F.col("symbol").isNotNull())
    # Files follow each other by name; the rows of one keep their order.
    files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(files), F.lit(0)).alias("_before")
    starts = lines.groupBy("_file").agg((F.max("_row") + 1).alias("_rows")).select("_file", before)
    # One row for each file. Without a broadcast, all lines of a file would go to one task.
    ordered = lines.join(F.broadcast(starts), "_file").select("symbol", "value", (F.col("_before") + F.col("_row")).alias("line"))
    chunked, n_tasks = chunks_and_tasks(ordered, ["symbol"], "line", hot_rows)
    rolled = rolling_stddev(chunked, ["symbol"], ["line"], "value", WINDOW_ROWS, n_tasks=n_tasks)
    return profile_from_rolled(rolled, n_rows=True)


def history_coverage(spark: SparkSession, data_dir: str, hot_rows: int = HOT_ASSET_ROWS) -> DataFrame:
    """Per asset: first and last obs_ts, row and time counts, null values and complete windows."""
    rolled = rolling_by_asset(read_history(spark, data_dir).select("symbol", "obs_ts", "seq", "value"), hot_rows=hot_rows)
    return rolled.groupBy("symbol").agg(
        F.min("obs_ts").alias("first_obs_ts"),
        F.max("obs_ts").alias("last_obs_ts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("obs_ts").alias("n_times"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("n_null_values"),
        F.count("rolling_std").alias("complete_windows"),
    )


def daily_closes(deduped: DataFrame) -> DataFrame:
    """Daily open, high, low, close and count per asset from deduplicated rows."""
    rows = deduped.where(F.col("value").isNotNull()).withColumn("obs_date", utc_date("obs_ts"))
    tick = F.struct("obs_ts", "value")
    return rows.groupBy("symbol", "obs_date").agg(
        F.min(tick)["value"].alias("open"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max(tick)["value"].alias("close"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def daily_close_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One open/high/low/close row per asset and UTC day, after restatements."""
    return daily_closes(dedupe_history(read_history(spark, data_dir)))


def history_max_drawdown(spark: SparkSession, data_dir: str, hot_rows: int = HOT_ASSET_ROWS) -> DataFrame:
    """Maximum drawdown of each asset's own prices, with peak and trough times.

    The running high is taken per time chunk and combined with the highs of
    the earlier chunks (a small prefix over one row per chunk), so a hot asset
    is never sorted in one task.
    """
    return max_drawdown(read_history(spark, data_dir), hot_rows)


def max_drawdown(history: DataFrame, hot_rows: int = HOT_ASSET_ROWS) -> DataFrame:
    """``history_max_drawdown`` over keyed history rows."""
    kept = dedupe_history(history).where(F.col("value") > 0).select("symbol", "obs_ts", "value")
    chunked = time_chunks(kept, ["symbol"], "obs_ts", hot_rows)
    # (value, -micros): the larger struct is the higher price, earliest on ties.
    high = F.struct(F.col("value").alias("v"), (-F.unix_micros("obs_ts")).alias("t"))
    chunk_high = chunked.groupBy("symbol", CHUNK).agg(F.max(high).alias("_chunk_high"))
    earlier = Window.partitionBy("symbol").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_high.select("symbol", CHUNK, F.max("_chunk_high").over(earlier).alias("_prior_high"))
    running = Window.partitionBy("symbol", CHUNK).orderBy("obs_ts").rowsBetween(Window.unboundedPreceding, 0)
    with_high = chunked.withColumn("_run_high", F.max(high).over(running)).join(prior, ["symbol", CHUNK], "left")
    peak = F.when(
        F.col("_prior_high").isNull() | (F.col("_run_high") >= F.col("_prior_high")), F.col("_run_high")
    ).otherwise(F.col("_prior_high"))
    dd = with_high.withColumn("_peak", peak).select(
        "symbol",
        (F.col("value") / F.col("_peak.v") - F.lit(1.0)).alias("dd"),
        "obs_ts",
        F.timestamp_micros(-F.col("_peak.t")).alias("peak_ts"),
    )
    worst = dd.groupBy("symbol").agg(F.min(F.struct("dd", "obs_ts", "peak_ts")).alias("_w"))
    return worst.select(
        "symbol",
        F.col("_w.dd").alias("max_drawdown"),
        F.col("_w.peak_ts").alias("peak_ts"),
        F.col("_w.obs_ts").alias("trough_ts"),
    )


DAYS_PER_YEAR = 365  # assets quoted every calendar day


def history_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: volatility of daily log returns between consecutive quoted days.

    Daily closes come from the deduplicated history; days with a non-positive
    close are left out, and each remaining close is compared with the one of
    the asset's previous quoted day. The window runs over one row per asset
    and day, so an asset's partition is bounded by its calendar span, not by
    how many ticks it has. The annualised figure scales the sample deviation
    by the square root of 365.
    """
    closes = daily_closes(dedupe_history(read_history(spark, data_dir))).where(F.col("close") > 0)
    by_day = Window.partitionBy("symbol").orderBy("obs_date")
    returns = closes.select(
        "symbol", "obs_date", F.log(F.col("close") / F.lag("close").over(by_day)).alias("log_return")
    )
    daily = F.stddev_samp("log_return")
    return returns.groupBy("symbol").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.count("log_return").alias("n_returns"),
        F.avg("log_return").alias("mean_log_return"),
        daily.alias("daily_volatility"),
        (daily * F.lit(float(DAYS_PER_YEAR) ** 0.5)).alias("annualised_volatility"),
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days missing inside each asset's observed span, and the longest gap."""
    days = read_history(spark, data_dir).select("symbol", utc_date("obs_ts").alias("d")).distinct()
    prev = Window.partitionBy("symbol").orderBy("d")
    gaps = days.withColumn("_gap", F.date_diff("d", F.lag("d").over(prev)) - 1)
    return gaps.groupBy("symbol").agg(
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("days_observed"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    ).select(
        "symbol",
        "first_date",
        "last_date",
        "days_observed",
        (F.date_diff("last_date", "first_date") + 1 - F.col("days_observed")).cast("int").alias("days_missing"),
        "longest_gap_days",
    )


def late_arrivals_report(spark: SparkSession, data_dir: str, late_after_seconds: int = 86_400) -> DataFrame:
    """Per asset with late rows: all rows, late rows and the largest delay in seconds."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("obs_ts")
    rows = read_history(spark, data_dir).select("symbol", delay.alias("_delay"))
    agg = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_delay") > F.lit(late_after_seconds * 1_000_000), F.lit(1))).alias("n_late"),
        F.max("_delay").alias("_max_delay"),
    )
    return agg.where(F.col("n_late") > 0).select(
        "symbol", "n_rows", "n_late", F.floor(F.col("_max_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds")
    )


def restated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with more than one version: the count, first and current value."""
    version = F.struct("ingested_at", "seq", "value")
    agg = read_history(spark, data_dir).groupBy("symbol", "obs_ts").agg(
        F.count_distinct("seq").alias("n_versions"),
        F.min(version).alias("_first"),
        F.max(version).alias("_last"),
    )
    return agg.where(F.col("n_versions") > 1).select(
        "symbol", "obs_ts", "n_versions", F.col("_first.value").alias("first_value"), F.col("_last.value").alias("last_value")
    )


def top_volatile_assets(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` assets with the largest finite relative deviation (percent_sd)."""
    prof = history_profile(spark, data_dir).where(is_finite("percent_sd"))
    top = top_k_in_order(prof, [F.col("percent_sd").desc(), F.col("symbol").asc()], k)
    return top.select("position", "symbol", "percent_sd", "value_volatility_score", "avg_value")


def approx_median_price(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5%, 50% and 95% price levels of each asset (mergeable sketches)."""
    rows = read_history(spark, data_dir).where(F.col("value").isNotNull())
    qs = F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95))
    agg = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_values"), F.percentile_approx("value", qs, accuracy).alias("_p")
    )
    return agg.select("symbol", "n_values", F.col("_p")[0].alias("p05"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p95"))


def approx_assets_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows per UTC day and a HyperLogLog estimate of the distinct assets quoted."""
    rows = read_history(spark, data_dir).select("symbol", utc_date("obs_ts").alias("obs_date"))
    return rows.groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("symbol", rsd).alias("approx_assets")
    )


def approx_history_profile(spark: SparkSession, data_dir: str, busy_rows: int = 100_000) -> DataFrame:
    """A per-asset profile that looks at only some windows of very long histories.

    Row counts and the highest, lowest and mean price are exact. The mean rolling
    deviation is exact for assets of up to ``busy_rows`` rows; for the others it
    comes from as many slices of their time as keep its error below about 1%.
    Repeated and restated rows count as they are, which saves the deduplication.
    """
    history = read_history(spark, data_dir).select("symbol", "obs_ts", "seq", "value")
    return approx_profile(history, busy_rows)


def approx_profile(history: DataFrame, busy_rows: int, slice_rows: int = 10_000) -> DataFrame:
    """``approx_history_profile`` over keyed history rows."""
    prices = history.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("value").alias("max_value"), F.min("value").alias("min_value"), F.avg("value").alias("avg_value")
    )
    # At most one name for each ``busy_rows`` rows.
    busy = [r["symbol"] for r in prices.where(F.col("n_rows") > busy_rows).select("symbol").collect()]
    is_busy = F.col("symbol").isin(busy) if busy else F.lit(False)
    deviations = rolling_by_asset(history.where(~is_busy)).groupBy("symbol").agg(F.avg("rolling_std").alias("std_dev"))
    if busy:
        deviations = deviations.unionByName(sampled_mean_stddev(history.where(is_busy), WINDOW_ROWS, slice_rows).drop("n_windows"))
    return with_relative_measures(prices.join(deviations, "symbol"), ("n_rows",))


def approx_percent_sd_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the finite percent_sd and value_volatility_score across assets."""
    from volatix.plans.snapshot import _quantile_rows

    prof = history_profile(spark, data_dir).select("percent_sd", "value_volatility_score")
    long = prof.unpivot([], ["percent_sd", "value_volatility_score"], "measure", "value").where(is_finite("value"))
    return _quantile_rows(long, "measure", accuracy)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return
# --------------------------------------------------------------------------

_PROFILE_SELECT = "SELECT symbol, std_dev, max_value, min_value, avg_value, percent_sd, value_volatility_score FROM profile"

INGEST_PRICE_HISTORY_SQL = _q.with_ctes(_q.HIST_CTE, body="SELECT symbol, obs_ts, value, ingested_at, seq FROM hist_k")

DEDUPE_PRICE_HISTORY_SQL = _q.with_ctes(
    _q.HIST_CTE, _q.DEDUPE_CTE, body="SELECT symbol, obs_ts, value, ingested_at, seq, n_versions FROM dedupe"
)

ROLLING_PRICE_STDDEV_SQL = _q.with_ctes(
    _q.HIST_CTE, _q.ROLLED_CTE, body="SELECT symbol, obs_ts, seq, value, rolling_std, window_rows FROM rolled"
)

HISTORY_PROFILE_SQL = _q.with_ctes(_q.HIST_CTE, _q.ROLLED_CTE, _q.PROFILE_CTE, body=_PROFILE_SELECT)

HISTORY_PROFILE_FILE_ORDER_SQL = _q.with_ctes(
    _q.HIST_CTE,
    "g AS (SELECT symbol, obs_ts, value, CASE WHEN count(value) OVER w = 10 THEN stddev_pop(value) OVER w END AS rolling_std "
    "FROM hist WINDOW w AS (ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))",
    "rolled AS (SELECT * FROM g WHERE symbol IS NOT NULL AND obs_ts IS NOT NULL)",
    _q.PROFILE_CTE,
    body=_PROFILE_SELECT,
)

HISTORY_COVERAGE_SQL = _q.with_ctes(
    _q.HIST_CTE,
    _q.ROLLED_CTE,
    body="SELECT symbol, min(obs_ts) AS first_obs_ts, max(obs_ts) AS last_obs_ts, CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST(count(DISTINCT obs_ts) AS BIGINT) AS n_times, CAST(count(*) - count(value) AS BIGINT) AS n_null_values, "
    "CAST(count(rolling_std) AS BIGINT) AS complete_windows FROM rolled GROUP BY symbol",
)

_UTC_DATE = "CAST(timezone('UTC', obs_ts) AS DATE)"

DAILY_CLOSE_HISTORY_SQL = _q.with_ctes(
    _q.HIST_CTE,
    _q.DEDUPE_CTE,
    f"d AS (SELECT symbol, obs_ts, value, {_UTC_DATE} AS obs_date FROM dedupe WHERE value IS NOT NULL)",
    body="SELECT symbol, obs_date, arg_min(value, obs_ts) AS open, max(value) AS high, min(value) AS low, "
    "arg_max(value, obs_ts) AS close, CAST(count(*) AS BIGINT) AS n_obs FROM d GROUP BY symbol, obs_date",
)

HISTORY_RETURN_VOLATILITY_SQL = _q.with_ctes(
    _q.HIST_CTE,
    _q.DEDUPE_CTE,
    f"d AS (SELECT symbol, obs_ts, value, {_UTC_DATE} AS obs_date FROM dedupe WHERE value IS NOT NULL)",
    "c AS (SELECT symbol, obs_date, arg_max(value, obs_ts) AS close FROM d GROUP BY symbol, obs_date)",
    "r AS (SELECT symbol, obs_date, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY obs_date)) AS lr "
    "FROM c WHERE close > 0)",
    body="SELECT symbol, min(obs_date) AS first_date, max(obs_date) AS last_date, CAST(count(*) AS BIGINT) AS n_days, "
    "CAST(count(lr) AS BIGINT) AS n_returns, avg(lr) AS mean_log_return, stddev_samp(lr) AS daily_volatility, "
    "stddev_samp(lr) * sqrt(365) AS annualised_volatility FROM r GROUP BY symbol",
)

HISTORY_MAX_DRAWDOWN_SQL = _q.with_ctes(
    _q.HIST_CTE,
    _q.DEDUPE_CTE,
    "k AS (SELECT symbol, obs_ts, value FROM dedupe WHERE value > 0)",
    "r AS (SELECT *, max(struct_pack(v := value, t := -epoch_us(obs_ts), ts := obs_ts)) OVER (PARTITION BY symbol ORDER BY obs_ts "
    "ROWS UNBOUNDED PRECEDING) AS hi FROM k)",
    "p AS (SELECT symbol, obs_ts, value / hi.v - 1 AS dd, hi.ts AS peak_ts FROM r)",
    body="SELECT symbol, arg_min(dd, (dd, obs_ts)) AS max_drawdown, arg_min(peak_ts, (dd, obs_ts)) AS peak_ts, "
    "arg_min(obs_ts, (dd, obs_ts)) AS trough_ts FROM p GROUP BY symbol",
)

HISTORY_GAPS_SQL = _q.with_ctes(
    _q.HIST_CTE,
    f"d AS (SELECT DISTINCT symbol, {_UTC_DATE} AS d FROM hist_k)",
    "g AS (SELECT symbol, d, date_diff('day', lag(d) OVER (PARTITION BY symbol ORDER BY d), d) - 1 AS gap FROM d)",
    body="SELECT symbol, min(d) AS first_date, max(d) AS last_date, CAST(count(*) AS INTEGER) AS days_observed, "
    "CAST(date_diff('day', min(d), max(d)) + 1 - count(*) AS INTEGER) AS days_missing, "
    "CAST(COALESCE(max(gap), 0) AS INTEGER) AS longest_gap_days FROM g GROUP BY symbol",
)

LATE_ARRIVALS_REPORT_SQL = _q.with_ctes(
    _q.HIST_CTE,
    "d AS (SELECT symbol, epoch_us(ingested_at) - epoch_us(obs_ts) AS delay FROM hist_k)",
    body="SELECT symbol, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE delay > 86400000000) AS BIGINT) AS n_late, "
    "CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds FROM d GROUP BY symbol "
    "HAVING count(*) FILTER (WHERE delay > 86400000000) > 0",
)

RESTATED_OBSERVATIONS_SQL = _q.with_ctes(
    _q.HIST_CTE,
    body="SELECT symbol, obs_ts, CAST(count(DISTINCT seq) AS BIGINT) AS n_versions, "
    "arg_min_null(value, (ingested_at, seq)) AS first_value, arg_max_null(value, (ingested_at, seq)) AS last_value "
    "FROM hist_k GROUP BY symbol, obs_ts HAVING count(DISTINCT seq) > 1",
)

TOP_VOLATILE_ASSETS_SQL = _q.with_ctes(
    _q.HIST_CTE,
    _q.ROLLED_CTE,
    _q.PROFILE_CTE,
    body="SELECT CAST(row_number() OVER (ORDER BY percent_sd DESC, symbol) AS INTEGER) AS position, symbol, percent_sd, "
    f"value_volatility_score, avg_value FROM profile WHERE {_q.finite('percent_sd')} "
    "ORDER BY percent_sd DESC, symbol LIMIT 20",
)
