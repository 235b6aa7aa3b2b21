"""Standardisation with population statistics fitted on a subset of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column, one aggregate pass.

    The result is one row of 2 x len(columns) numbers; it is returned to the
    caller so it can be saved beside a model and applied as literals.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    stats = {}
    for c in columns:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        stats[c] = (float(m) if m is not None else 0.0, float(s) if s is not None else 0.0)
    return stats


def scaled(column: str | Column, mean: float, std: float) -> Column:
    """``(x - mean) / std``, or 0 when ``std`` is 0."""
    c = F.col(column) if isinstance(column, str) else column
    if std == 0.0:
        return F.lit(0.0)
    return (c - F.lit(mean)) / F.lit(std)
