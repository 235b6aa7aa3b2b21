"""Category codes against plain sorting, with a dictionary of any size."""

from __future__ import annotations

import pytest

from volatix.plans.snapshot import encode_categories


@pytest.mark.parametrize("threshold", ["10485760", "-1"])
def test_codes_are_sorted_positions(spark, threshold):
    texts = [None, "pos", "PoS", " PoS", "ähre", "pos"] + [f"text {i * 7919 % 30000}" for i in range(30000)]
    rows = [(i, text, "same" if i % 2 else None) for i, text in enumerate(texts)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        coded = encode_categories(spark.createDataFrame(rows, "id long, a string, b string"), ["a", "b"]).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    place = {text: i for i, text in enumerate(sorted({t for t in texts if t is not None}))}
    assert sorted(map(tuple, coded)) == [(i, place.get(a, -1), 0 if b else -1) for i, a, b in rows]


def test_columns_without_any_text(spark):
    empty = spark.createDataFrame([(1, None)], "id long, a string")
    assert [tuple(r) for r in encode_categories(empty, ["a"]).collect()] == [(1, -1)]
