"""Numbering rows in a global order without pulling them into one task.

``row_number()`` over an unpartitioned window moves every row to a single
task. Here the rows are range-partitioned and sorted by Spark's ordinary
distributed sort, each row remembers its partition and its place in it, the
sorted rows are checkpointed (so the numbering is stable if a task is
re-run), and a table with one count per partition supplies offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volatix.session import checkpoint_dir

_LOCAL_BITS = 33


def number_in_order(df: DataFrame, order: Sequence[Column | str], position_col: str = "position") -> DataFrame:
    """Add a 1-based ``position_col`` following ``order`` (ties must be broken by the caller)."""
    checkpoint_dir(df.sparkSession)
    stamped = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    stored = stamped.checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = stored.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted data: bounded, safe to broadcast.
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    numbered = stored.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(position_col, F.col("_off") + local + F.lit(1)).drop(
        "_mid", "_pid", "_off"
    )


def top_k_in_order(df: DataFrame, order: Sequence[Column | str], k: int, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k (a distributed top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
