"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint is cut into blocks of bits. Two fingerprints that differ in few
bits agree on several whole blocks, so every choice of blocks is a key under
which they meet. Under a key, fingerprints are sorted by their Gray rank, which
puts those that share bits next to each other, and a tree is built over them: a
node holds the bits that all its fingerprints share beyond those of the node
above. A search adds up the differences on its way down and leaves out a whole
node once they are too many.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.llm.components import connected_components
from volatix.llm.groups import whole_groups
from volatix.llm.storage import stored
from volatix.session import table_path

SEED = 42
SPARE_BLOCKS = 3
TILE = 2048
CHILDREN = 8
PAIRS_AT_ONCE = 1 << 22
SLICE = 1 << 16


def fingerprint(text: str | None, width: int) -> int:
    """A bit for each of the 64 bits of the hashes of ``width``-word shingles that
    more than half of them have, after lower-casing A to Z. Repeated shingles
    count again, fewer words are one shingle, and no words give 0."""
    words = (text or "").encode().lower().split()
    count = max(1, len(words) - width + 1) if words else 0
    ones = np.zeros(64, np.int64)
    for start in range(0, count, SLICE):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), SEED) for i in range(start, min(start + SLICE, count))]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def block_masks(distance: int) -> list[int]:
    """Masks of which two fingerprints with at most ``distance`` different bits
    agree on one at least: all choices of ``SPARE_BLOCKS`` blocks."""
    cuts = np.linspace(0, 64, distance + SPARE_BLOCKS + 1).astype(int).tolist()
    blocks = [(1 << end) - (1 << start) for start, end in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, SPARE_BLOCKS)]


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


class Level:
    """Nodes over runs of ``CHILDREN`` nodes of the level below, or of fingerprints."""

    def __init__(self, group: np.ndarray, ones: np.ndarray, zeros: np.ndarray, first: np.ndarray, least: int):
        new = np.append(True, group[1:] != group[:-1])
        place = np.arange(len(group)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        self.child = np.flatnonzero(place % least == 0)
        self.children = np.diff(self.child, append=len(group))
        self.group, self.first = group[self.child], first[self.child]
        self.ones, self.zeros = np.bitwise_and.reduceat(ones, self.child), np.bitwise_and.reduceat(zeros, self.child)


def joined(labels: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """``labels`` after joining the groups of the items ``one`` and ``two``; a label is the first item of its group."""
    while True:
        low = np.minimum(labels[one], labels[two])
        if (labels[one] == labels[two]).all():
            return labels
        roots = labels.copy()
        np.minimum.at(roots, labels[one], low)
        np.minimum.at(roots, labels[two], low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
        labels = roots[labels]


def near_prints(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of fingerprints that connect all those of one group which
    differ in at most ``distance`` bits, directly or through others."""
    order = np.lexsort((gray_rank(prints), group))
    group, prints = group[order], prints[order]
    new = np.append(True, group[1:] != group[:-1])
    start = np.flatnonzero(new)[np.cumsum(new) - 1]
    place = np.arange(len(group)) - start
    levels = [Level(group, prints, ~prints, np.arange(len(group)), 1)]
    while len(levels[-1].group) > new.sum():
        below = levels[-1]
        levels.append(Level(below.group, below.ones, below.zeros, below.first, CHILDREN))
    for above, below in zip(levels[1:], levels):
        owner = np.repeat(np.arange(len(above.child)), above.children)
        below.own = (below.ones | below.zeros) & ~(above.ones | above.zeros)[owner]
    levels[-1].own = levels[-1].ones | levels[-1].zeros
    labels, work = np.arange(len(group)), np.cumsum(place)
    tops, begin = np.cumsum(new) - 1, 0
    while begin < len(group):
        end = max(begin + 1, int(np.searchsorted(work, work[begin] + PAIRS_AT_ONCE)))
        item = begin + np.flatnonzero(place[begin:end] > 0)
        node, differ = tops[item], np.zeros(len(item), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            level = levels[depth]
            differ = differ + np.bitwise_count((prints[item] ^ level.ones[node]) & level.own[node])
            lowest = np.minimum.reduceat(labels, level.first)[node]
            alike = (lowest == np.maximum.reduceat(labels, level.first)[node]) & (lowest == labels[item])
            able = (differ <= distance) & (level.first[node] < item) & ~alike
            item, node, differ = item[able], node[able], differ[able]
            if depth:
                n = level.children[node]
                item, differ = np.repeat(item, n), np.repeat(differ, n)
                node = np.repeat(level.child[node] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        labels = joined(labels, item, node)
        begin = end
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return order[linked], order[labels[linked]]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all different fingerprints of ``prints``
    (id, print) which differ in at most ``distance`` bits.

    Keys with many fingerprints are dealt into tiles, and each two tiles meet in
    a task of their own, so no task gets more than a few thousand of one key.
    """
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed(mask)))) for i, mask in enumerate(block_masks(distance))]
    filed = prints.select("id", "print", F.explode(F.array(*keys)).alias("key"))
    sizes = filed.groupBy("key").agg(F.count("*").alias("n"))
    busy = stored(sizes.where(F.col("n") > TILE).select("key", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")), "bit-groups")
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != F.col("tile"))
    dealt = filed.join(busy, "key", "left").withColumn("tile", tile).withColumn("other", F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(0))).otherwise(others)))
    pair = F.when(F.col("tiles").isNull(), F.col("key")).otherwise(F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")))
    met = dealt.select(pair.alias("pair"), "id", "print").repartition("pair").sortWithinPartitions("pair")

    def search(batches):
        for table in whole_groups(batches, "pair", 1 << 18):
            pair, ids, values = (table[c].to_numpy() for c in ("pair", "id", "print"))
            edge = np.append(True, pair[1:] != pair[:-1])
            some = ~(edge & np.append(edge[1:], True))
            if some.any():
                ids = ids[some]
                one, two = near_prints(pair[some], values[some].view(np.uint64), distance)
                yield pa.RecordBatch.from_arrays([pa.array(ids[one]), pa.array(ids[two])], ["a", "b"])

    return met.mapInArrow(search, "a long, b long")


def fingerprint_groups(docs: DataFrame, width: int = 5, distance: int = 3) -> DataFrame:
    """Groups ``docs`` (doc_id, text) by fingerprints that differ in at most ``distance`` bits.

    Returns doc_id, print (the fingerprint as a signed number) and component_id,
    the smallest doc_id that links lead to. No link is missed. A null text, or
    one without words, has fingerprint 0 and links like any other. Rows without
    doc_id are left out, repeated rows are returned as often as they occur, and
    rows that give one doc_id several texts are judged text by text. Other
    columns are ignored.
    """

    def sign(batches):
        for batch in batches:
            prints = np.array([fingerprint(text, width) for text in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    own = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    signed = stored(own.mapInArrow(sign, "doc_id long, print long"), "bit-groups")
    prints = stored(signed.groupBy("print").agg(F.min("doc_id").alias("id")), "bit-groups")
    groups = prints.join(connected_components(near_links(prints, distance)), "id", "left")
    return signed.join(groups.select("print", F.coalesce("component", "id").alias("component_id")), "print").select("doc_id", "print", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document by four-word shingles, and its group at four different bits or fewer."""
    groups = fingerprint_groups(spark.read.parquet(table_path(data_dir, "documents")), width=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
