"""Null-, NaN- and infinity-aware numeric expressions.

ANSI mode makes ``x / 0`` raise and NaN compares greater than every number,
so every division and comparison in the jobs goes through these helpers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Texts read as missing in sheet cells (the usual spreadsheet / CSV export
# tokens), besides a real null.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# A plain decimal number: sign, digits, optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def empty_to_null(c: str | Column) -> Column:
    """Empty text becomes null; all other text is kept exactly."""
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """``num / den`` where a nonzero number over 0 is signed infinity and
    0/0 or a null input is null (never an ANSI error)."""
    n, d = col_(num), col_(den)
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when((d == 0) & (n == 0), F.lit(None).cast("double"))
        .when((d == 0) & (n > 0), F.lit(INF))
        .when(d == 0, F.lit(-INF))
        .otherwise(n.cast("double") / d.cast("double"))
    )


def is_finite(c: str | Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def zero_non_finite(c: str | Column) -> Column:
    """Null, NaN and +-infinity become 0; finite values are unchanged."""
    c = col_(c)
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def is_missing_token(text: str | Column) -> Column:
    """True when a sheet cell is null or one of ``MISSING_TOKENS``."""
    t = col_(text)
    return t.isNull() | t.isin(MISSING_TOKENS)


def trim_blanks(text: str | Column) -> Column:
    return F.regexp_replace(col_(text), r"^\s+|\s+$", "")


def parses_as_decimal(text: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return trim_blanks(text).rlike(DECIMAL_PATTERN)


def sheet_number(text: str | Column) -> Column:
    """Sheet cell to double: missing gives 0.0, a decimal its value, other text null."""
    t = col_(text)
    return (
        F.when(is_missing_token(t), F.lit(0.0))
        .when(parses_as_decimal(t), trim_blanks(t).try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def sheet_number_unparseable(text: str | Column) -> Column:
    """True when a sheet cell is neither missing nor a decimal number."""
    t = col_(text)
    return ~is_missing_token(t) & ~parses_as_decimal(t)
