"""The mean rolling deviation of very long series from some of their rows.

A series is cut into slices of equal row counts in time order. Deviations are
taken in evenly spaced slices only. How far the means of slices lie from
those of their neighbours bounds the error of their overall mean; where the bound is too wide, the
slices halfway between are taken in too, or at last the whole series.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volatix.operators.rolling import CHUNK, rolling_stddev, time_chunks

FIRST_SLICES = 32
DEVIATIONS = 4


def error_bound(means: list[float], share: float) -> float:
    """``DEVIATIONS`` standard errors of the mean of evenly spaced ``means``, which make up a ``share`` of all.

    Each is compared with the middle of its neighbours, so a steady trend is no error.
    """
    bends = sum((a - 2 * b + c) ** 2 for a, b, c in zip(means, means[1:], means[2:]))
    n = len(means)
    return DEVIATIONS * ((1 - share) * bends / (6 * (n - 2) * n)) ** 0.5 if n > 2 else float("inf")


def sampled_mean_stddev(history: DataFrame, width: int = 10, slice_rows: int = 10_000, tolerance: float = 0.005) -> DataFrame:
    """``(symbol, std_dev, n_windows)`` for series (symbol, obs_ts, seq, value) of
    more than ``slice_rows`` rows each.

    The error is a ``tolerance`` share of the result at most, but for the few
    windows that cross the edges of slices and a small probability. A series that
    would need every second slice is taken whole, and exactly. ``n_windows`` counts
    the complete windows looked at; without any, ``std_dev`` is null.
    """
    sliced = time_chunks(history, ["symbol"], "obs_ts", slice_rows, "seq")
    slices = dict(sliced.groupBy("symbol").agg((F.max(CHUNK) + 1).alias("n")).collect())
    step = {symbol: 1 << max(0, (n // FIRST_SLICES).bit_length() - 1) for symbol, n in slices.items()}
    found: dict[str, dict[int, tuple[float, int]]] = defaultdict(dict)
    unsure = {symbol for symbol in slices if step[symbol] > 1}
    order = Window.partitionBy("symbol", CHUNK).orderBy("obs_ts", "seq").rowsBetween(1 - width, 0)
    deviation = F.when(F.count("value").over(order) == width, F.stddev_pop("value").over(order))
    while unsure:
        wanted = [(s, c) for s in unsure for c in range(0, slices[s], step[s]) if c not in found[s]]
        # Two values for each slice that is looked at.
        chosen = F.broadcast(history.sparkSession.createDataFrame(wanted, f"symbol string, {CHUNK} long"))
        rolled = sliced.join(chosen, ["symbol", CHUNK], "left_semi").withColumn("rolling_std", deviation)
        for r in rolled.groupBy("symbol", CHUNK).agg(F.sum("rolling_std").alias("total"), F.count("rolling_std").alias("n")).collect():
            found[r["symbol"]][r[CHUNK]] = (r["total"], r["n"])
        for symbol in list(unsure):
            means = [total / n for _, (total, n) in sorted(found[symbol].items()) if n]
            if means and error_bound(means, len(found[symbol]) / slices[symbol]) <= tolerance * abs(sum(means) / len(means)):
                unsure.remove(symbol)
            else:
                step[symbol] //= 2
                unsure -= {symbol} if step[symbol] == 1 else set()
    whole = [symbol for symbol in slices if step[symbol] == 1]
    rows = []
    for symbol in slices.keys() - set(whole):
        totals, counts = zip(*found[symbol].values(), strict=True)
        rows.append((symbol, sum(t or 0.0 for t in totals) / sum(counts), sum(counts)))
    some = history.sparkSession.createDataFrame(rows, "symbol string, std_dev double, n_windows long")
    if not whole:
        return some
    rolled = rolling_stddev(sliced.where(F.col("symbol").isin(whole)), ["symbol"], ["obs_ts", "seq"], "value", width)
    return some.unionByName(rolled.groupBy("symbol").agg(F.avg("rolling_std").alias("std_dev"), F.count("rolling_std").alias("n_windows")))
