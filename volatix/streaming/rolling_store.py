"""Rolling deviations and price profiles kept current batch by batch.

Three stored tables carry the state: the last rows of every asset, all rows with
their deviation, and for each asset and month the sums that a profile needs.
Rows that are newer than all others of their asset need only its last rows, and
are added without reading what is stored. A late row has its month worked out
anew, and the months after it as far as its windows reach.

A batch's changes are worked out and stored before any table changes. So a
stopped batch is either worked out again from unchanged tables, or applied to
those tables that do not have it yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volatix.functions.volatility import utc_month
from volatix.operators.rolling import tasks_to_sort
from volatix.plans.history import WINDOW_ROWS, rolling_by_asset, with_relative_measures
from volatix.sources.buckets import BucketedTable, Log, replacing

ROWS = "symbol string, obs_ts timestamp, seq long, value double, rolling_std double, window_rows int"
LATEST = "symbol string, tail array<struct<obs_ts: timestamp, seq: long, value: double>>"
MONTHS = f"{LATEST}, month string, n_rows long, n_values long, total double, highest double, lowest double, n_windows long, total_std double"
TAIL = WINDOW_ROWS - 1
POINT = ["obs_ts", "seq", "value"]


def last_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and tail: the rows before the next one's window ends, oldest first."""
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in ("obs_ts", "seq")])
    few = rows.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= TAIL)
    return few.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*POINT))).alias("tail"))


def unpacked(tails: DataFrame) -> DataFrame:
    return tails.select("symbol", F.inline("tail"))


def months_of(rolled: DataFrame) -> DataFrame:
    """The sums of each asset and month of ``rolled``."""
    keys = ["symbol", "month"]
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in ("obs_ts", "seq")])
    rows = rolled.withColumn("month", utc_month("obs_ts"))
    n_tasks = tasks_to_sort(rolled.sparkSession, rolled.count())
    if n_tasks:
        rows = rows.repartition(n_tasks, *keys)
    return rows.withColumn("_place", F.row_number().over(newest)).groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.count("value").alias("n_values"), F.sum("value").alias("total"), F.max("value").alias("highest"),
        F.min("value").alias("lowest"), F.count("rolling_std").alias("n_windows"), F.sum("rolling_std").alias("total_std"),
        F.array_sort(F.collect_list(F.when(F.col("_place") <= TAIL, F.struct(*POINT)))).alias("tail"),
    )


class RollingStore:
    """The state of all assets under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        table = lambda name, schema, area: BucketedTable(spark, f"{root}/{name}", schema, ["symbol"], area)
        self.spark, self.root = spark, root
        self.rows = table("rows", ROWS, utc_month("obs_ts"))
        self.months, self.latest = table("months", MONTHS, None), table("latest", LATEST, None)
        self.worked_out = Log(spark, f"{root}/worked-out")

    def add(self, batch: DataFrame, name: str) -> None:
        """Takes in the rows of ``batch`` (symbol, obs_ts, seq, value); one that was taken in before changes nothing."""
        parts = {part: f"{self.root}/changes/{name}/{part}" for part in ("new", "late", "latest")}
        if {"batch": name} not in self.worked_out.records():
            for part, rows in self._changes(batch).items():
                rows.write.mode("overwrite").parquet(parts[part])
            self.worked_out.add({"batch": name})
        read = lambda part, schema: self.spark.read.schema(schema).parquet(parts[part])
        new, late = read("new", ROWS), read("late", ROWS)
        month = {"month": utc_month("obs_ts")}
        self.rows.append(new, f"{name}-new")
        self.rows.merge(late, replacing(["symbol", "month"], month), f"{name}-late")
        self.months.append(months_of(new), f"{name}-new", within=new)
        self.months.merge(months_of(late), replacing(["symbol", "month"]), f"{name}-late", within=late)
        self.latest.merge(read("latest", LATEST), replacing(["symbol"]), name)

    def _changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        """New rows of assets without late ones; whole months of the others; and every asset's last rows."""
        batch = batch.select("symbol", *POINT)
        tails = self.latest.read_touched(batch)
        first = batch.groupBy("symbol").agg(F.min(F.struct("obs_ts", "seq")).alias("first"))
        newest = F.element_at("tail", -1)
        ended = tails.select("symbol", F.struct(newest["obs_ts"].alias("obs_ts"), newest["seq"].alias("seq")).alias("last"))
        late = first.join(ended, "symbol").where("first <= last").select("symbol")
        behind = tails.join(late, "symbol", "left_anti").join(first.select("symbol"), "symbol", "left_semi")
        known = unpacked(tails.join(first.select("symbol"), "symbol", "left_semi"))
        return {
            "new": rolled_after(batch.join(late, "symbol", "left_anti"), unpacked(behind)),
            "late": self._repaired(batch.join(late, "symbol", "left_semi"), late),
            "latest": last_rows(batch.unionByName(known), ["symbol"]),
        }

    def _repaired(self, rows: DataFrame, assets: DataFrame) -> DataFrame:
        """The months of ``assets`` that ``rows`` fall into or whose windows reach back to them, with these rows."""
        known = self.months.read_touched(assets).join(assets, "symbol", "left_semi")
        stored = known.groupBy("symbol", "month").agg(F.sum("n_rows").alias("n"), F.flatten(F.collect_list("tail")).alias("tail"))
        added = rows.groupBy("symbol", utc_month("obs_ts").alias("month")).agg(F.count("*").alias("more"))
        both = stored.join(added, ["symbol", "month"], "full").fillna(0, ["n", "more"])
        order = Window.partitionBy("symbol").orderBy("month")
        through = F.sum(F.col("n") + F.col("more")).over(order.rowsBetween(Window.unboundedPreceding, 0))
        both = both.withColumn("through", through).withColumn("before", F.col("through") - F.col("n") - F.col("more"))
        changed = F.max(F.when(F.col("more") > 0, F.col("through"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
        both = both.withColumn("again", (F.col("more") > 0) | F.coalesce(F.col("before") - changed < TAIL, F.lit(False)))
        needed = F.min(F.when(F.col("again"), F.col("before"))).over(order.rowsBetween(1, Window.unboundedFollowing))
        both = both.withColumn("behind", ~F.col("again") & F.coalesce(needed - F.col("through") < TAIL, F.lit(False)))
        again = both.where("again and n > 0").select("symbol", "month", F.col("tail")[0]["obs_ts"].alias("obs_ts"))
        old = self.rows.read_touched(again).withColumn("month", utc_month("obs_ts"))
        old = old.join(again.select("symbol", "month"), ["symbol", "month"], "left_semi").select("symbol", *POINT)
        return rolled_after(rows.unionByName(old), unpacked(both.where("behind")))

    def profile(self) -> DataFrame:
        """Each asset's price range, mean, mean rolling deviation and relative measures."""
        mean = lambda total, n: F.when(F.sum(n) > 0, F.sum(total) / F.sum(n))
        return with_relative_measures(self.months.read().groupBy("symbol").agg(
            mean("total_std", "n_windows").alias("std_dev"), F.max("highest").alias("max_value"),
            F.min("lowest").alias("min_value"), mean("total", "n_values").alias("avg_value"),
        ))


def rolled_after(rows: DataFrame, behind: DataFrame) -> DataFrame:
    """``rows`` with their rolling deviation, given the rows ``behind`` them."""
    both = rows.withColumn("own", F.lit(True)).unionByName(behind.withColumn("own", F.lit(False)))
    return rolling_by_asset(both).where("own").select("symbol", *POINT, "rolling_std", "window_rows")
