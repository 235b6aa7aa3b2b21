"""Removal of long word passages that an earlier document has already.

Consecutive windows that share a minimiser travel as one packed string of word
codes to the minimiser's bucket. Sorting the bucket's windows brings equal ones
together, each group led by its earliest document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volatix.llm.repeats import Windows, merged, repeated_windows
from volatix.llm.words import run_hashes, word_hashes
from volatix.session import table_path


def codes(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode())[0]


def earliest_documents(length: int):
    """Compares the windows of many strings by sorting."""

    def compare(table: pa.Table, strings: list[np.ndarray]) -> pa.Table:
        hashes = [run_hashes(s, length) for s in strings]
        owner = np.repeat(np.arange(len(strings)), [len(h) for h in hashes])
        at = np.concatenate([np.arange(len(h)) for h in hashes])
        hashes, key, doc = np.concatenate(hashes), table["key"].to_numpy()[owner], table["doc_id"].to_numpy()[owner]
        order = np.lexsort((doc, hashes, key))
        new = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(key[order]) != 0))
        first = np.empty(len(order), np.int64)
        first[order] = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        start = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(first) != 0)))
        n = np.diff(start, append=len(owner))
        return pa.table({
            "key": key[start], "digest": table["digest"].to_numpy()[owner[start]],
            "at": at[start].astype(np.int32), "n": n.astype(np.int32), "earliest": first[start],
        })

    return compare


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` without the words that lie in a window of ``length`` words which
    a document with a smaller doc_id has too.

    All columns stay; ``text`` loses the passages, and n_words and n_removed
    are added. Windows are judged on the input. White space around kept words
    stays, and a text without such a passage stays as it is. A null text stays
    null with 0 words. Rows without doc_id are kept whole; rows that share a
    doc_id do not count as repeats of each other.
    """
    windows = Windows(length, 6, codes, codes, earliest_documents(length), earlier=True)
    found = repeated_windows(docs, windows).select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), F.col("spans").alias("_spans"))
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    joined = docs.select(*kept).join(found, (docs["doc_id"] == found["_doc"]) & (F.hash(docs["text"]) == found["_text"]), "left").drop("_doc", "_text")
    schema = T.StructType([docs.schema[c] for c in kept]).add("n_words", "long").add("n_removed", "long")

    def cut(batches):
        for batch in batches:
            texts, words, removed = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["_spans"].to_pylist(), strict=True):
                data = (text or "").encode()
                _, starts, _ = word_hashes(data)
                runs = merged(spans)
                edges = np.append(starts, len(data))
                parts, at = [], 0
                for start, end in runs:
                    parts.append(data[at : edges[start]])
                    at = edges[end]
                texts.append(b"".join([*parts, data[at:]]).decode() if runs else text)
                words.append(len(starts))
                removed.append(sum(end - start for start, end in runs))
            columns = [pa.array(texts, pa.string()) if c == "text" else batch[c] for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.int64()), pa.array(removed, pa.int64())], [*kept, "n_words", "n_removed"])

    return joined.mapInArrow(cut, schema)


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words, removed words, and a digest of the words that stay."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    digest = F.sha2(F.array_join(words, " "), 256).alias("kept_sha256")
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", digest)
