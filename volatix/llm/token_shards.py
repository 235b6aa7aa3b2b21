"""Token ids in binary shards with constant-time access by document key.

A shard is two files. The payload holds the raw ids of its documents in
ascending key order. The index holds a minimal perfect hash of the keys: for
each hashed position the place and number of the document's ids, and a
fingerprint that tells a foreign key from a stored one, so no key is kept.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volatix.llm.encoder import encoder_of
from volatix.llm.storage import shared_files, stored
from volatix.session import fresh_dir, table_path

MANIFEST = "shard long, file string, min_key long, n_keys long, n_tokens long"
ENTRY = np.dtype([("fingerprint", np.uint32), ("length", np.uint32), ("start", np.uint64)])


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of integer keys."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to the numbers 0 to n - 1.

    Each level marks the cells of a bit array that exactly one key hashes to;
    keys that collide go on to the next level. A key's number is the count of
    marked cells before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels, self.before, marked = levels, [], 0
        for bits in levels:
            self.before.append(marked + np.cumsum(bits) - 1)
            marked += int(bits.sum())

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            cell = (mixed(keys, len(levels)) % np.uint64(2 * len(keys) + 1)).astype(np.int64)
            bits = np.bincount(cell, minlength=2 * len(keys) + 1) == 1
            levels.append(bits)
            keys = keys[~bits[cell]]
        return cls(levels)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for keys it was not made of."""
        found, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before, strict=True)):
            cell = (mixed(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            found[open_[bits[cell]]] = before[cell[bits[cell]]]
            open_ = open_[~bits[cell]]
        return found

    def save(self, file) -> None:
        np.save(file, np.array([len(bits) for bits in self.levels], np.int64))
        np.save(file, np.packbits(np.concatenate([np.empty(0, bool), *self.levels])))

    @classmethod
    def load(cls, file) -> PerfectHash:
        sizes, bits = np.load(file), np.unpackbits(np.load(file)).astype(bool)
        return cls(np.split(bits[: sizes.sum()], np.cumsum(sizes)[:-1]) if len(sizes) else [])


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, 1000) >> np.uint64(32)).astype(np.uint32)


def write_shards(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encodes ``docs`` (doc_id, text), appends ``end_id`` to each, and writes
    the shards below ``folder`` in ascending doc_id order.

    Returns the manifest: a row for each shard. Only files that it names
    belong to the result, so files of a task that was lost or ran twice do no
    harm. A null or empty text has the end id alone. Rows without doc_id
    cannot be looked up and are left out; of rows that share a doc_id the
    smallest text is kept. No documents give no shards.
    """

    def write(batches):
        encoder, files, path = encoder_of(tokenizer_file), *shared_files(folder)
        width = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else np.uint32
        name = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}"
        keys, lengths, payload = [], [], None
        for batch in batches:
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                if keys and keys[-1] == key:
                    continue
                payload = payload or files.open_output_stream(f"{path}/{name}.ids")
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype(width)
                payload.write(ids.tobytes())
                keys.append(key)
                lengths.append(len(ids))
        if not keys:
            return
        payload.close()
        known, sizes = np.array(keys, np.int64), np.array(lengths, np.uint64)
        order = PerfectHash.of(known)
        entries = np.empty(len(keys), ENTRY)
        at = order(known)
        entries["fingerprint"][at], entries["length"][at] = fingerprints(known), sizes
        entries["start"][at] = np.cumsum(sizes) - sizes
        with files.open_output_stream(f"{path}/{name}.index") as out:
            np.save(out, np.array([np.dtype(width).itemsize]))
            order.save(out)
            np.save(out, entries)
        row = [[TaskContext.get().partitionId()], [name], keys[:1], [len(keys)], [int(sizes.sum())]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["shard", "file", "min_key", "n_keys", "n_tokens"])

    files, path = shared_files(folder)
    files.create_dir(path)
    keyed = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    ordered = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-shards")


def read_documents(manifest: DataFrame, folder: str, keys: DataFrame) -> DataFrame:
    """Looks up ``keys`` (doc_id): doc_id, start (tokens of all documents
    before it), n_tokens and ids (little-endian unsigned 32-bit).

    Each key is looked up once; null keys and keys without a document have no
    row. The first key of each shard, eight bytes a shard, goes to all tasks to
    find a key's shard.
    """
    bounds = manifest.select("min_key", "shard").orderBy("min_key").toPandas()
    firsts, shards = bounds["min_key"].to_numpy(np.int64), bounds["shard"].to_numpy(np.int64)

    def route(batches):
        for batch in batches:
            wanted = batch["doc_id"].to_numpy(zero_copy_only=False)
            at = np.searchsorted(firsts, wanted, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].filter(pa.array(at >= 0)), pa.array(shards[at[at >= 0]])], ["doc_id", "shard"]
            )

    def read(batches):
        files, path = shared_files(folder)
        name, width, order, entries, payload = None, 0, None, None, None
        for batch in batches:
            names = np.array(batch["file"].to_pylist(), object)
            wanted, befores = batch["doc_id"].to_numpy(), batch["before"].to_numpy()
            cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                if names[a] != name:
                    name = names[a]
                    with files.open_input_file(f"{path}/{name}.index") as file:
                        width, order, entries = int(np.load(file)[0]), PerfectHash.load(file), np.load(file)
                    payload = files.open_input_file(f"{path}/{name}.ids")
                keys_ = wanted[a:b]
                at = order(keys_)
                good = (at >= 0) & (entries["fingerprint"][at] == fingerprints(keys_))
                found = entries[at[good]]
                ids = []
                for entry in found:
                    payload.seek(int(entry["start"]) * width)
                    raw = payload.read(int(entry["length"]) * width)
                    ids.append(np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys_[good]), pa.array(found["start"].astype(np.int64) + befores[a]),
                     pa.array(found["length"].astype(np.int64)), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("min_key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = manifest.select("shard", "file", before.alias("before"))
    routed = keys.select(F.col("doc_id").cast("long")).where(F.col("doc_id").isNotNull()).distinct()
    by_shard = routed.mapInArrow(route, "doc_id long, shard long").join(places, "shard")
    near = by_shard.repartition(max(1, len(shards)), "shard").sortWithinPartitions("shard", "doc_id").select("doc_id", "file", "before")
    return near.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the ids of all documents as shards, reads every document back by
    its key, and returns its place, length and checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), fresh_dir(spark, "token-ids")
    manifest = write_shards(docs, folder, tokenizer, end_id=0)
    found = read_documents(manifest, folder, docs.select("doc_id"))
    return found.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
