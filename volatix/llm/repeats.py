"""Search for windows of text that occur more than once in a corpus.

A window is a fixed number of consecutive units, words or bytes. Each window is
filed under the smallest hash of the short runs in it, so equal windows meet
under one key wherever they stand. Consecutive windows under one key form a
string. Only keys that occur again go on; equal strings are counted once; and
only keys with different strings need the text itself, which travels packed to
the key's bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volatix.llm.storage import stored
from volatix.llm.words import mixed, powers, run_hashes

SLICE = 1 << 21
CROWDED = 200
PIECE = 16
BATCH_STRINGS = 4096
ANYWHERE = -(1 << 63)
STRINGS = "key long, digest long, doc_id long, copies long, kinds long, lead int, n int, packed binary"
RUNS = "key long, digest long, at int, n int, earliest long"


@dataclass(frozen=True)
class Windows:
    """``units`` turns a text into hashes of its units and ``codes`` into what
    travels in a packed string. ``compare`` finds the repeated windows of a
    batch of strings. With ``earlier`` a window counts as repeated only in
    documents after the first that has it. One task compares up to ``room`` times
    ``CROWDED`` different strings of a key; more are counted by ``crowded_keys``."""

    length: int
    gram: int
    units: Callable[[str | None], np.ndarray]
    codes: Callable[[str | None], np.ndarray]
    compare: Callable[[pa.Table, list[np.ndarray]], pa.Table]
    earlier: bool
    room: int = 1


def sliding_first_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the first smallest value in each run of ``width``."""
    count = len(values) - width + 1
    marked = (values & ~np.uint64(0x3FFFFF)) | np.arange(len(values), dtype=np.uint64)
    padded = np.append(marked, np.full(-len(marked) % width, ~np.uint64(0))).reshape(-1, width)
    from_left = np.minimum.accumulate(padded, axis=1).ravel()
    from_right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(from_right[:count], from_left[width - 1 : width - 1 + count]) & np.uint64(0x3FFFFF)).astype(np.int64)


def strings_of(units: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Key, digest, first window, number of windows and place of the key's run
    in it, for each string of a text; long texts are worked through in slices."""
    for start in range(0, len(units) - length + 1, SLICE):
        part = units[start : start + SLICE + length - 1]
        grams, whole = run_hashes(part, gram), run_hashes(part, length)
        anchor = sliding_first_minimum(grams, length - gram + 1)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        n = np.diff(first, append=len(anchor))
        digest = mixed(whole[first] * powers(3)[1] + whole[first + n - 1] * powers(3)[2] + n.astype(np.uint64))
        yield grams[anchor[first]].view(np.int64), digest.view(np.int64), first + start, n, anchor[first] - first


def repeated_windows(docs: DataFrame, windows: Windows) -> DataFrame:
    """Where ``docs`` (doc_id, text) repeat: doc_id, text_id and spans, an array
    of (start, end) in units that may overlap. ``text_id`` is the text's
    ``F.hash`` and tells texts under one doc_id apart. Documents without repeats
    have no row. Rows without doc_id take no part."""
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.hash("text").alias("text_id"), "text")
    able = docs.where(F.octet_length("text") >= windows.length)

    def keys(batches):
        for batch in batches:
            found = [s[0] for text in batch["text"].to_pylist() for s in strings_of(windows.units(text), windows.length, windows.gram)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *found]))], ["key"])

    def strings(batches):
        for batch in batches:
            found = [
                (np.full(len(s[0]), doc), np.full(len(s[0]), text_id, np.int32), *s)
                for doc, text_id, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_id", "text")), strict=True)
                for s in strings_of(windows.units(text), windows.length, windows.gram)
            ]
            if found:
                doc, text_id, key, digest, first, n, lead = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (key, digest, doc, text_id, first, n.astype(np.int32), lead.astype(np.int32))],
                    ["key", "digest", "doc_id", "text_id", "first", "n", "lead"],
                )

    # Counts are stored before they are joined: Spark splits a busy key only if both sides come straight from a shuffle.
    again = stored(able.select("text").mapInArrow(keys, "key long").groupBy("key").count().where("count > 1").select("key"), "repeats")
    found = able.mapInArrow(strings, "key long, digest long, doc_id long, text_id int, first long, n int, lead int")
    members = stored(found.join(again, "key"), "repeats")

    kinds = members.groupBy("key", "digest").agg(
        F.min(F.struct("doc_id", "text_id", "first")).alias("one"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("lead").alias("lead")
    )
    kinds = stored(kinds, "repeats")
    counted = kinds.join(stored(kinds.groupBy("key").agg(F.count("*").alias("kinds")), "repeats"), "key")
    earliest = F.col("one.doc_id") if windows.earlier else F.lit(ANYWHERE)
    copied = F.col("kinds") == 1 if windows.earlier else F.col("copies") > 1
    whole = counted.where(copied).select("key", "digest", F.lit(0).alias("at"), "n", earliest.alias("earliest"))
    wanted = counted.where("kinds > 1").groupBy("one.doc_id", "one.text_id").agg(
        F.collect_list(F.struct("key", "digest", "one.first", "copies", "kinds", "lead", "n")).alias("wanted")
    )

    def pack(batches):
        for batch in batches:
            for doc, text, parts in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "wanted")), strict=True):
                codes = windows.codes(text)
                packed = [codes[p["first"] : p["first"] + p["n"] + windows.length - 1].tobytes() for p in parts]
                columns = [[p[c] for p in parts] for c in ("key", "digest", "copies", "kinds", "lead", "n")]
                types = [pa.int64()] * 4 + [pa.int32()] * 2
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*arrays[:2], pa.array([doc] * len(parts), pa.int64()), *arrays[2:], pa.array(packed, pa.binary())],
                    ["key", "digest", "doc_id", "copies", "kinds", "lead", "n", "packed"],
                )

    texts = stored(docs.join(wanted, ["doc_id", "text_id"]).mapInArrow(pack, STRINGS), "repeats")
    size = windows.codes("a").itemsize

    def compare(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            rows += batch.num_rows
            if rows >= BATCH_STRINGS:
                table = pa.concat_tables(held).combine_chunks()
                own = table["key"].to_numpy()
                cut = int(np.argmax(own == own[-1]))
                if cut:
                    yield from compared(table[:cut])
                held, rows = [table[cut:]], len(own) - cut
        if rows:
            yield from compared(pa.concat_tables(held).combine_chunks())

    def compared(table: pa.Table):
        codes = [np.frombuffer(x, f"u{size}") for x in table["packed"].to_pylist()]
        return windows.compare(table, codes).to_batches()

    bucketed = texts.where(F.col("kinds") <= CROWDED * windows.room).repartition("key").sortWithinPartitions("key")
    runs = whole.unionByName(bucketed.mapInArrow(compare, RUNS)).unionByName(crowded_keys(texts.where(F.col("kinds") > CROWDED * windows.room), windows, size))
    spans = members.drop("n").join(runs, ["key", "digest"]).where(F.col("earliest") < F.col("doc_id"))
    start = F.col("first") + F.col("at")
    span = F.struct(start.alias("start"), (start + F.col("n") + windows.length - 1).alias("end"))
    return spans.groupBy("doc_id", "text_id").agg(F.collect_list(span).alias("spans"))


def crowded_keys(strings: DataFrame, windows: Windows, size: int) -> DataFrame:
    """The same answer for keys with very many different strings, such as those
    at the edge of a passage that a large part of the corpus quotes.

    No task gets a whole key. Strings are cut into pieces of ``PIECE`` windows,
    at fixed distances from the key's run, so strings that share text share
    pieces. Each different piece is kept once, and only its windows are counted
    one by one, combined before the shuffle.
    """

    def cut(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = [np.frombuffer(x, f"u{size}").astype(np.uint64) for x in batch["packed"].to_pylist()]
            hashes = [run_hashes(mixed(x + np.uint64(1)), windows.length) for x in codes]
            cuts = [np.unique(np.append(0, np.arange(lead % PIECE, len(h), PIECE))) for lead, h in zip(batch["lead"].to_pylist(), hashes, strict=True)]
            owner, at = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts]), np.concatenate(cuts)
            ends = np.cumsum([0, *map(len, hashes)])
            lists = pa.ListArray.from_arrays(pa.array(np.append(ends[owner] + at, ends[-1]).astype(np.int32)), pa.array(np.concatenate(hashes).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(owner)) for c in ("key", "digest", "doc_id", "copies")), pa.array(at.astype(np.int32)), lists],
                ["key", "digest", "doc_id", "copies", "at", "hashes"],
            )

    pieces = strings.mapInArrow(cut, "key long, digest long, doc_id long, copies long, at int, hashes array<long>").withColumn("piece", F.xxhash64("hashes"))
    kinds = pieces.groupBy("key", "piece").agg(F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies"), F.first("hashes").alias("hashes"))
    each = stored(kinds, "repeats").select("key", "piece", "doc_id", "copies", F.size("hashes").alias("of"), F.posexplode("hashes").alias("in", "hash"))
    total = each.groupBy("key", "hash").agg(F.min("doc_id").alias("earliest"), F.sum("copies").alias("total")).where("total > 1")
    earliest = F.col("earliest") if windows.earlier else F.lit(ANYWHERE)
    again = each.join(stored(total, "repeats"), ["key", "hash"]).select("key", "piece", "of", "in", earliest.alias("earliest"))
    run = lambda at, n, first: F.struct(at.cast("int").alias("in"), n.cast("int").alias("n"), first.alias("earliest"))
    alike = (F.count("*") == F.first("of")) & (F.min("earliest") == F.max("earliest"))
    runs = again.groupBy("key", "piece").agg(
        F.when(alike, F.array(run(F.lit(0), F.first("of"), F.min("earliest")))).otherwise(F.collect_list(run(F.col("in"), F.lit(1), F.col("earliest")))).alias("runs")
    )
    found = pieces.select("key", "digest", "piece", "at").join(stored(runs, "repeats"), ["key", "piece"]).select("key", "digest", "at", F.explode("runs").alias("run"))
    return found.select("key", "digest", (F.col("at") + F.col("run.in")).alias("at"), "run.n", "run.earliest")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans as maximal runs."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or []):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs
