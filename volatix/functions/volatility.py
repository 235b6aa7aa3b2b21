"""Volatility expressions: change ratios, the large-move flag, bands and label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from volatix.functions.numeric import col_, safe_divide

# Band edges of the two price-movement ratios: a ratio of 0 is band 1, then
# (0, e1) band 2, [e1, e2) band 3, [e2, e3) band 4, anything else band 5.
BAND_EDGES_90 = (25.0, 100.0, 500.0)
BAND_EDGES_30 = (10.0, 50.0, 100.0)

# The 30-day ratio strictly above this cut-off marks a large move.
LARGE_MOVE_CUTOFF = 61.5


def change_ratio(move: str | Column, price: str | Column) -> Column:
    """``|move / price|``: 0 when either is null or both are 0, +inf for a
    nonzero move over a zero price."""
    return F.coalesce(F.abs(safe_divide(move, price)), F.lit(0.0))


def large_move_flag(ratio: str | Column, cutoff: float = LARGE_MOVE_CUTOFF) -> Column:
    """1 when the ratio is strictly above ``cutoff`` (infinity included), else 0."""
    r = col_(ratio)
    return F.when(r.isNotNull() & (r > F.lit(cutoff)), F.lit(1)).otherwise(F.lit(0))


def volatility_band(ratio: str | Column, edges: Sequence[float]) -> Column:
    """Band 1..5 of a non-negative ratio; negatives, infinity and null give 5."""
    r = col_(ratio)
    e1, e2, e3 = edges
    return (
        F.when(r == 0, F.lit(1))
        .when((r > 0) & (r < e1), F.lit(2))
        .when((r >= e1) & (r < e2), F.lit(3))
        .when((r >= e2) & (r < e3), F.lit(4))
        .otherwise(F.lit(5))
    )


def volatility_label(band_a: str | Column, band_b: str | Column) -> Column:
    """Mean of the two bands rounded half to even (1.5 and 2.5 give 2)."""
    return F.bround((col_(band_a) + col_(band_b)) / F.lit(2.0), 0).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """Year and month of a timestamp in UTC, such as ``2024-07``."""
    return F.substring(utc_date(ts).cast("string"), 1, 7)
