"""Category dictionaries: each distinct text of a column mapped to its sorted rank.

Texts are ranked by Spark's binary string order, which is Unicode code-point
order, so upper case sorts before lower case and a leading blank first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volatix.operators.positions import number_in_order


def category_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, code)``: zero-based rank of each distinct
    non-null value among its column's distinct values.

    The unpivot is followed by a distinct, which Spark runs as a partial
    aggregate, so only distinct values per map task are shuffled. One
    distributed sort ranks all columns together, however many values they have.
    """
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    numbered = number_in_order(long.where(F.col("value").isNotNull()).distinct(), ["column_name", "value"])
    # One row for each column: safe to broadcast.
    first = numbered.groupBy("column_name").agg(F.min("position").alias("_first"))
    code = (F.col("position") - F.col("_first")).cast("int").alias("code")
    return numbered.join(F.broadcast(first), "column_name").select("column_name", "value", code)


def encode_with_dictionary(df: DataFrame, dictionary: DataFrame, columns: Sequence[str], missing_code: int = -1) -> DataFrame:
    """Replace each column's values by their codes; null and unlisted ones give ``missing_code``.

    Each column is joined with its part of the dictionary. Pass a stored one,
    partitioned by ``column_name``: Spark then knows the size of each part and
    broadcasts the small ones, which leaves ``df`` unshuffled.
    """
    out = df
    for c in columns:
        part = dictionary.where(F.col("column_name") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.join(part, F.col(c) == F.col(f"_v_{c}"), "left")
    codes = {c: F.coalesce(F.col(f"_code_{c}"), F.lit(missing_code)).cast("int").alias(c) for c in columns}
    return out.select(*[codes.get(c, F.col(c)) for c in df.columns])
