"""Exact, reproducible hold-out splits and folds without a global sort.

Every key gets a 64-bit hash of (seed, key). The keys with the smallest
hashes are held out, exactly ``ceil(fraction x n)`` of them; folds take the
keys in turn. Instead of
sorting all keys in one task, keys are bucketed by the top bits of the hash;
a bounded table of bucket counts gives each bucket its offset, and ranks are
taken within buckets in parallel. The result depends only on the set of keys
and the seed, never on partitioning or row order.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def _hash_ranks(keys: DataFrame, key_col: str, seed: int) -> DataFrame:
    """``(key, _rank, _n)``: each distinct key's place by hash, from 1, and their number."""
    h = F.xxhash64(F.lit(int(seed)), F.col(key_col))
    hashed = keys.select(key_col).distinct().select(key_col, h.alias("_h"))
    hashed = hashed.withColumn("_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    # At most 2**BUCKET_BITS rows: safe in one partition and to broadcast.
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_b",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(whole).alias("_n"),
    )
    within = Window.partitionBy("_b").orderBy("_h", key_col)
    return hashed.join(F.broadcast(offsets), "_b").select(
        key_col, (F.col("_off") + F.row_number().over(within)).alias("_rank"), "_n"
    )


def exact_holdout(
    keys: DataFrame,
    key_col: str,
    fraction: float = 0.35,
    seed: int = 101,
    flag_col: str = "held_out",
) -> DataFrame:
    """``(key, flag)`` for each distinct key of ``keys``; ``ceil(fraction x n)`` are True."""
    frac = Fraction(str(fraction)).limit_denominator(1_000_000)
    k = F.floor((F.col("_n") * F.lit(frac.numerator) + F.lit(frac.denominator - 1)) / F.lit(frac.denominator))
    return _hash_ranks(keys, key_col, seed).select(key_col, (F.col("_rank") <= k).alias(flag_col))


def folds(keys: DataFrame, key_col: str, n_folds: int = 5, seed: int = 101, fold_col: str = "fold") -> DataFrame:
    """``(key, fold)`` for each distinct key, from 0; the sizes of the folds differ by at most one."""
    return _hash_ranks(keys, key_col, seed).select(key_col, (F.col("_rank") % n_folds).cast("int").alias(fold_col))
