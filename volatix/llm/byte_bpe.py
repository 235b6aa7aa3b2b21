"""Byte-level BPE from a file of ranked byte strings, and back.

The merges run in Spark's own array functions: a word starts as its single
bytes, and each step joins the neighbours of the lowest rank. That is done once
for each frequent word of the corpus. Texts then look their words up by hash,
and the rare words left are merged where they stand.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.llm.storage import stored
from volatix.llm.words import mixed, powers
from volatix.session import table_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENCODED = "doc_id long, ids binary"
DECODED = f"{ENCODED}, decoded binary"
CELLS = 65_537
WIDTH = 1 << 20
RARE = np.uint32(0xFFFFFFFF)
ROWS = 256


def read_ranks(file: str) -> dict[bytes, int]:
    """The ranks of a file with a base64 byte string and its rank in each line."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def word_ids(ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from a column of words to their ids, with the ranks as a literal.

    For every two tokens that make a third the literal has their ids as one
    number and the third's rank, in cells by remainder, so a look-up reads one
    cell. A word's state is its ids and the rank of each with its successor;
    joining two neighbours changes two ranks.
    """
    cells: list[dict[str, list]] = [{"k": [], "v": []} for _ in range(CELLS)]
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            if token[:cut] in ranks and token[cut:] in ranks:
                pair = ranks[token[:cut]] * WIDTH + ranks[token[cut:]]
                cells[pair % CELLS]["k"].append(pair)
                cells[pair % CELLS]["v"].append(rank)
    pairs = F.from_json(F.lit(json.dumps(cells)), "array<struct<k:array<bigint>,v:array<int>>>")
    single = F.from_json(F.lit(json.dumps([ranks[bytes([byte])] for byte in range(256)])), "array<int>")

    def encode(word: Column) -> Column:
        def of(table: Column, letters: Column) -> Column:
            def rank(one: Column, two: Column) -> Column:
                pair = one.cast("long") * WIDTH + two
                return let(F.get(table, (pair % CELLS).cast("int")), lambda cell: F.get(cell["v"], F.array_position(cell["k"], pair).cast("int") - 1))

            def joined(state: Column, lowest: Column, at: Column) -> Column:
                ids, next_ = state["ids"], state["next"]
                before = F.slice(F.array(rank(F.get(ids, at - 2), lowest)), F.lit(1), F.least(at - 1, F.lit(1)))
                return F.struct(
                    F.concat(F.slice(ids, F.lit(1), at - 1), F.array(lowest), F.slice(ids, at + 2, F.size(ids))).alias("ids"),
                    F.concat(
                        F.slice(next_, F.lit(1), F.greatest(at - 2, F.lit(0))), before,
                        F.array(rank(lowest, F.get(ids, at + 1))), F.slice(next_, at + 2, F.size(ids)),
                    ).alias("next"),
                )

            def step(state: Column, _: Column) -> Column:
                return let(F.array_min(state["next"]), lambda lowest: F.when(lowest.isNull(), state).otherwise(
                    let(F.array_position(state["next"], lowest).cast("int"), lambda at: joined(state, lowest, at))
                ))

            ids = F.transform(F.sequence(F.lit(1), F.length(letters)), lambda i: F.get(single, F.ascii(F.substr(letters, i, F.lit(1)))))
            start = let(ids, lambda ids: F.struct(ids.alias("ids"), F.transform(ids, lambda one, i: rank(one, F.get(ids, i + 1))).alias("next")))
            return F.aggregate(F.sequence(F.lit(1), F.length(letters)), start, step, lambda state: state["ids"])

        letters = F.decode(word.cast("binary"), "ISO-8859-1")
        return let(pairs, lambda table: let(letters, lambda letters: of(table, letters)))

    return encode


def few_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in small parts, so that a task holds what it makes for ``ROWS`` rows only."""
    for batch in batches:
        yield from (batch.slice(start, ROWS) for start in range(0, batch.num_rows, ROWS))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string of an Arrow array, none of them empty."""
    if not len(strings):
        return np.empty(0, np.uint64)
    ends = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    raw = np.frombuffer(strings.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    firsts, lengths = ends[:-1] - ends[0], np.diff(ends)
    place = np.arange(len(raw)) - np.repeat(firsts, lengths)
    return mixed(np.add.reduceat((raw.astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[place], firsts))


def frequent_words(words: DataFrame, most: int) -> DataFrame:
    """The most frequent of ``words`` (word), at most ``most`` of them, cut at a power of two of their count."""
    counts = stored(words.groupBy("word").agg(F.floor(F.log2(F.count("*"))).alias("power")), "word-counts")
    total, least = 0, 64
    for power, n in sorted(((r["power"], r["n"]) for r in counts.groupBy("power").agg(F.count("*").alias("n")).collect()), reverse=True):
        if total + n > most:
            break
        total, least = total + n, power
    return counts.where(F.col("power") >= least).select("word")


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, most_words: int = 1_000_000, decoded: bool = False
) -> DataFrame:
    """Encodes ``docs`` (doc_id, text): doc_id and ids, little-endian unsigned
    32-bit; with ``decoded`` also the bytes that the ids stand for, as
    ``decode_ids`` gives them, without another Python process for each task.

    Every match of ``pattern`` is a word of its own; special tokens are
    ordinary text. A null or empty text has no ids; repeated rows and null ids
    are kept. At most ``most_words`` encoded words go to all tasks; the others
    are merged in place, so the result does not depend on that number.
    """
    spark, encode = docs.sparkSession, word_ids(ranks)
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"(?U){pattern}"), F.lit(0))
    frequent = frequent_words(docs.select(F.explode(words).alias("word")), most_words)
    known = frequent.select("word", encode(F.col("word")).alias("ids")).toArrow().combine_chunks()
    if len(known):
        texts, lists = (known[c].chunk(0) for c in ("word", "ids"))
        hashes, ends, ids = string_hashes(texts.cast(pa.string())), lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()
    else:
        hashes, ends, ids = np.empty(0, np.uint64), np.zeros(1, np.int64), np.empty(0, np.int32)
    order = np.argsort(hashes)
    shared = spark.sparkContext.broadcast((
        np.append(hashes[order], ~np.uint64(0)), np.append(ends[:-1][order], len(ids)),
        np.append(np.diff(ends)[order], 1), np.append(ids.astype(np.uint32), RARE),
    ))

    def look_up(batches):
        hashes, starts, sizes, ids = shared.value
        last = len(hashes) - 1
        for batch in few_rows(batches):
            found, rare = [], []
            for row in batch["words"]:
                texts = row.values
                wanted = string_hashes(texts)
                at = np.searchsorted(hashes[:last], wanted)
                missing = hashes[at] != wanted
                at[missing] = last
                n = sizes[at]
                place = np.repeat(starts[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                found.append(ids[place].tobytes())
                rare.append(texts.filter(pa.array(missing | (at == last))).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.binary()), pa.array(rare, pa.list_(pa.string()))], ["doc_id", "found", "rare"]
            )

    def fill(batches):
        for batch in few_rows(batches):
            whole = []
            for found, rare in zip(batch["found"].to_pylist(), batch["rare"], strict=True):
                values = np.frombuffer(found, np.uint32)
                if len(rare):
                    lists = rare.values
                    n = np.ones(len(values), np.int64)
                    gaps = values == RARE
                    n[gaps] = lists.value_lengths().to_numpy()
                    values, gaps = np.repeat(values, n), np.repeat(gaps, n)
                    values[gaps] = lists.flatten().to_numpy().astype(np.uint32)
                whole.append(values.tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(whole, pa.binary())], ["doc_id", "ids"])

    first = docs.select("doc_id", words.alias("words")).mapInArrow(look_up, "doc_id long, found binary, rare array<string>")
    parts = first.select("doc_id", "found", F.transform("rare", encode).alias("rare"))
    if not decoded:
        return parts.mapInArrow(fill, ENCODED)
    decode = decoder(ranks)
    return parts.mapInArrow(lambda batches: decode(fill(batches)), DECODED)


def decoder(ranks: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to batches of doc_id and ids the bytes of all the ids in a row."""
    pieces = {rank: token for token, rank in ranks.items()}

    def decode(batches):
        for batch in few_rows(batches):
            texts = [b"".join(map(pieces.__getitem__, np.frombuffer(ids or b"", np.uint32).tolist())) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return decode


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes of all its ids in a row; null ids count as none."""
    return encoded.select("doc_id", "ids").mapInArrow(decoder(ranks), DECODED)


def encoded_and_decoded(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    both = encode_texts(docs, ranks, decoded=True)
    tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return both.select("doc_id", tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
