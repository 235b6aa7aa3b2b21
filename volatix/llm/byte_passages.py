"""Removal of byte strings that occur more than once in a corpus.

Within a bucket, strings are aligned at the bucket's key and sorted suffixes
are built column by column for all of them at once: each round puts one byte in
front of every string, re-sorts by that byte alone, since the rest is sorted
already, and updates the common prefixes of neighbours. A neighbour with a
common prefix of the full window length is a repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.llm.repeats import ANYWHERE, Windows, merged, repeated_windows
from volatix.llm.words import mixed
from volatix.session import table_path

BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
# Keys as long as this are shared by copied text, hardly ever by common phrases.
GRAM = 64
# 20,000 strings of one key take up about 60 MB in a task.
ROOM = 100


def raw_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def column_by_column(length: int):
    """Compares the windows of many strings by their sorted suffixes."""

    def compare(table: pa.Table, strings: list[np.ndarray]) -> pa.Table:
        key, lead = table["key"].to_numpy(), table["lead"].to_numpy()
        left = length - GRAM
        columns = np.full((left + length, len(strings)), 256, np.int16)
        for row, string in enumerate(strings):
            columns[left - lead[row] : left - lead[row] + len(string), row] = string
        bucket = np.cumsum(np.append(0, np.diff(key) != 0)) * 257
        order, common = np.arange(len(strings)), np.zeros(len(strings), np.int64)
        repeated = np.zeros((left + 1, len(strings)), bool)
        for column in range(len(columns) - 1, -1, -1):
            symbol = (bucket + columns[column])[order]
            moved = np.argsort(symbol, kind="stable")
            symbol, order = symbol[moved], order[moved]
            same = np.append(False, (symbol[1:] == symbol[:-1]) & (symbol[1:] % 257 != 256))
            at = np.flatnonzero(same)
            longer = np.zeros(len(order), np.int64)
            if len(at):
                ranges = np.stack([moved[at - 1] + 1, moved[at] + 1], axis=1).ravel()
                longer[at] = 1 + np.minimum.reduceat(np.append(common, 0), ranges)[::2]
            common = longer
            if column <= left:
                whole = common >= length
                repeated[column, order] = whole | np.append(whole[1:], False)
        row, column = np.nonzero(repeated.T)
        at = column - left + lead[row]
        start = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(at) != 1))) if len(row) else np.empty(0, np.int64)
        return pa.table({
            "key": key[row[start]], "digest": table["digest"].to_numpy()[row[start]], "at": at[start].astype(np.int32),
            "n": np.diff(start, append=len(row)).astype(np.int32), "earliest": np.full(len(start), ANYWHERE),
        })

    return compare


def without_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cuts every byte of ``docs`` (doc_id, text) that lies in a string of
    ``length`` bytes which starts anywhere else too, in the same document or
    another.

    Returns doc_id, n_bytes, n_removed, n_spans and kept, the remaining bytes,
    which may end inside a character. Strings are judged on the input and never
    cross documents. A null text is empty. Rows without doc_id are kept whole;
    rows that share a doc_id count as places of their own.
    """
    windows = Windows(length, GRAM, lambda text: BYTE_CODES[raw_bytes(text)], raw_bytes, column_by_column(length), earlier=False, room=ROOM)
    found = repeated_windows(docs, windows).select(F.col("doc_id").alias("_doc"), "text_id", "spans")
    joined = docs.select("doc_id", "text").join(found, (F.col("doc_id") == F.col("_doc")) & (F.hash("text") == F.col("text_id")), "left").select("doc_id", "text", "spans")

    def cut(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                data, runs = (text or "").encode(), merged(spans)
                ends = [0, *(end for _, end in runs)]
                kept = b"".join(data[a:b] for a, b in zip(ends, [*(start for start, _ in runs), len(data)], strict=True))
                rows.append((len(data), len(data) - len(kept), len(runs), kept))
            sizes = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *sizes, pa.array([r[3] for r in rows], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_byte_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's bytes, removed bytes and runs, and a digest of the bytes that stay."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return without_repeated_bytes(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
