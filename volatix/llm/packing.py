"""Packing of encoded documents into training sequences of equal attention cost."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.llm.encoder import encoder_of
from volatix.session import table_path

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def sequence_sizes(tokens: int, limit: int) -> np.ndarray:
    """Sizes of the sequences that hold exactly ``tokens``: full ones, then
    falling powers of two, which need no padding."""
    rest = tokens % limit
    tail = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return np.array([limit] * (tokens // limit) + tail, np.int64)


def balance(lengths: list[int], limit: int, linear: float = 1.0, quadratic: float = 1 / 512) -> list[tuple[int, int, int, int, int]]:
    """Places documents of these lengths, the longest first, into the sequence
    of the lowest cost that can take them whole.

    A piece of n tokens costs ``linear * n + quadratic * n * n``: attention
    stays inside a document. A document that fits nowhere fills the sequence
    with the most room and goes on with its rest. Returns (document, start,
    length, sequence, offset) for each piece; every token lies in one piece.
    """
    sizes = sequence_sizes(sum(lengths), limit)
    room, cost = sizes.copy(), np.zeros(len(sizes))
    pieces = []
    for document in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start, left = 0, lengths[document]
        while left:
            at = int(np.where(room >= left, cost, np.inf).argmin())
            if room[at] < left:
                at = int(room.argmax())
            n = int(min(left, room[at]))
            pieces.append((document, start, n, at, int(sizes[at] - room[at])))
            room[at] -= n
            cost[at] += linear * n + quadratic * n * n
            start, left = start + n, left - n
    return pieces


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, limit: int = 2048, group_tokens: int = 1 << 20
) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) and packs them into sequences of at most
    ``limit`` tokens.

    Each task packs its documents in groups of about ``group_tokens`` tokens,
    so memory is bounded by a group and one document, and nothing is shuffled.
    Returns a row for each piece with its ids (little-endian unsigned 32-bit).
    A null or empty text is the end id alone; repeated rows and ids, also null
    ids, are packed as documents of their own; no documents give no rows.
    """

    def pack(batches):
        encoder, task, sequences = encoder_of(tokenizer_file), TaskContext.get().partitionId(), 0
        keys, ids, tokens = [], [], 0

        def packed():
            nonlocal sequences
            rows = balance([len(x) for x in ids], limit)
            at = (task << 40) + sequences
            sequences += 1 + max(row[3] for row in rows)
            document, start, length, sequence, offset = zip(*rows, strict=True)
            columns = [
                pa.array([keys[d] for d in document], pa.int64()), pa.array(start), pa.array(length),
                pa.array([len(ids[d]) for d in document]), pa.array([at + s for s in sequence]), pa.array(offset),
                pa.array([ids[d][s : s + n].tobytes() for d, s, n in zip(document, start, length, strict=True)], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                keys.append(key)
                ids.append(np.append(encoder.encode(text.as_py()), np.uint32(end_id)))
                tokens += len(ids[-1])
                if tokens >= group_tokens:
                    yield packed()
                    keys, ids, tokens = [], [], 0
        if keys:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, each piece with the checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
