"""Groups of documents whose shingle sets overlap, joined exactly.

Equal sets count once. Documents that share a locality-sensitive key form
blocks; within a block, documents are dealt into tiles by the size of their
sets, and only tiles of nearly equal sizes meet. There, the bits in which two
hashed bitmaps differ bound the overlap from above, and the few pairs that
pass are intersected exactly.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.llm.components import connected_components
from volatix.llm.storage import stored
from volatix.llm.words import mixed, run_hashes, word_hashes
from volatix.session import table_path

MISSED = 1.3e-7
BANDS, ROWS, MOST_BANDS = 40, 5, 200
TILE_DOCUMENTS, TILE_SHINGLES = 2048, 1 << 20


def bands_and_rows(percent: int) -> tuple[int, int]:
    """How many keys of how many minima find a pair at the threshold, but for a
    probability of ``MISSED``. Lower thresholds take more keys, then shorter ones."""
    for rows in range(ROWS, 0, -1):
        bands = max(BANDS, math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** rows)))) if percent < 100 else BANDS
        if bands <= MOST_BANDS:
            break
    return bands, rows


@cache
def factors(bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors for the hashes of each minimum and for its place in a key."""
    random = np.random.default_rng(7)
    each = random.integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    return each, random.integers(0, 1 << 63, rows, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words, after lower-casing
    A to Z. Fewer words are one shingle; a text without words has none."""
    words, _, _ = word_hashes((text or "").lower().encode() if (text or "").isascii() else (text or "").encode().lower())
    return np.unique(run_hashes(words, min(width, len(words)))) if len(words) else np.empty(0, np.uint64)


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """``bands`` keys of ``rows`` minima each. Two sets of similarity s share
    none with probability (1 - s**rows)**bands."""
    each, places = factors(bands, rows)
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(each), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 2048):
        np.minimum(least, (short[start : start + 2048, None] * each).min(axis=0), out=least)
    return mixed((least.reshape(bands, rows) * places).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)


class Tile:
    """Sets of nearly equal sizes and the links found among them."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]):
        order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
        self.ids, self.sets = [ids[i] for i in order], [sets[i] for i in order]
        self.sizes = np.array([len(s) for s in self.sets])
        bits = 1 << int(8 * self.sizes.max() - 1).bit_length()
        bits = min(max(bits, 256), 1 << 15)
        marks = np.zeros((len(ids), bits), bool)
        for row, shingles in zip(marks, self.sets, strict=True):
            row[(shingles % np.uint64(bits)).astype(np.int64)] = True
        self.bitmaps = np.packbits(marks, axis=1).view(np.uint64)

    def links(self, percent: int, every: bool = False) -> list[tuple[int, int]]:
        """Links that connect every two sets that links connect at all.

        Sets that are connected already are compared again only for ``every`` link.
        """
        group, found = np.arange(len(self.ids)), []
        for i in range(1, len(self.ids)):
            first = int(np.searchsorted(self.sizes, -(-percent * self.sizes[i] // 100)))
            if first >= i:
                continue
            total = self.sizes[first:i] + self.sizes[i]
            differ = np.bitwise_count(self.bitmaps[first:i] ^ self.bitmaps[i]).sum(axis=1, dtype=np.int64)
            bound = (total - differ) // 2
            able = np.flatnonzero((100 + percent) * bound >= percent * total)
            for j in first + able[np.argsort(-bound[able], kind="stable")]:
                if every or group[j] != group[i]:
                    common = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
                    if (100 + percent) * common >= percent * (self.sizes[i] + self.sizes[j]):
                        found.append((self.ids[i], self.ids[j]))
                        group[group == group[i]] = group[j]
        return found


def tile_links(blocks: DataFrame, docs: DataFrame, width: int, percent: int, every: bool) -> DataFrame:
    """Links (a, b) between the documents of each block, found tile by tile."""
    step = float(np.log(100 / min(percent, 99)))  # equal sets are one document here, so 100 needs no narrower bands
    band = F.floor(F.log("n_shingles") / step).alias("band")
    members = blocks.select("id", F.col("component").alias("block"), "n_shingles", band)
    spread = members.groupBy("block", "band").agg(F.greatest(F.count("*") / TILE_DOCUMENTS, F.sum("n_shingles") / TILE_SHINGLES).alias("n"))
    spread = spread.groupBy("block").agg(F.ceil(F.max("n")).cast("int").alias("tiles"))
    own = members.join(spread, "block").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("long"))

    def sets(batches):
        for batch in batches:
            raw = [shingle_set(text, width).tobytes() for text in batch["text"].to_pylist()]
            kept = [batch[c] for c in ("id", "block", "band", "tile", "tiles")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(raw, pa.binary())], ["id", "block", "band", "tile", "tiles", "shingles"])

    texts = own.join(docs.select(F.col("doc_id").alias("id"), "text"), "id").select("id", "block", "band", "tile", "tiles", "text")
    found = texts.mapInArrow(sets, "id long, block long, band long, tile long, tiles int, shingles binary")
    other = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t.cast("long"))
    near = found.select("*", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band2")).select("*", F.explode(other).alias("tile2"))
    one, two = F.struct("band", "tile"), F.struct(F.col("band2").alias("band"), F.col("tile2").alias("tile"))
    near = near.select(F.xxhash64("block", F.least(one, two), F.greatest(one, two)).alias("pair"), "id", "shingles")

    def compare(batches):
        place, ids, arrays = None, [], []

        def linked():
            pairs = Tile(ids, arrays).links(percent, every) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for pair, key, raw in zip(*(batch[c].to_pylist() for c in ("pair", "id", "shingles")), strict=True):
                if pair != place:
                    yield linked()
                    place, ids, arrays = pair, [], []
                ids.append(key)
                arrays.append(np.frombuffer(raw, np.uint64))
        yield linked()

    return near.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a long, b long")


def linked_sets(docs: DataFrame, width: int, percent: int, every: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents with their sets' digests, the different sets (id, digest), and links (a, b) between these."""
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    bands, rows = bands_and_rows(percent)

    def sign(batches):
        for batch in batches:
            found = [shingle_set(text, width) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in found], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in found], pa.binary()),
                 pa.array([band_keys(s, bands, rows) if len(s) else [] for s in found], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    signed = stored(docs.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, bands array<long>"), "near-copies")
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    classes = stored(classes, "near-copies")
    keys = classes.select("id", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("band", "hub")
    blocks = connected_components(keys.join(hubs, "band").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    links = tile_links(blocks.join(classes.select("id", "n_shingles"), "id"), docs, width, percent, every)
    return signed.select("doc_id", "n_shingles", "digest"), classes.select("id", "digest"), links


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups ``docs`` (doc_id, text) by overlapping sets of ``width``-word shingles.

    Two documents link when their sets' intersection is at least ``percent``
    hundredths of the union; a pair at the threshold is missed with a probability
    of about 1e-7 at most. Returns doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to. A null text, or one without words, has
    no shingles and stays alone. Rows without doc_id have no place in a group
    and are left out. Repeated rows are returned as often as they occur; rows
    that give one doc_id several texts are judged text by text.
    """
    signed, classes, links = linked_sets(docs, width, percent, every=False)
    groups = classes.join(connected_components(links), "id", "left")
    groups = groups.select("digest", F.coalesce("component", "id").alias("component_id"))
    joined = signed.join(groups, "digest", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_copy_links(docs: DataFrame, width: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Every link between different shingle sets of ``docs``, judged as by ``near_copy_groups``.

    Returns the links (a, b), a < b, once each, and the members of the sets
    (doc_id, n_shingles, set_id). A set goes by its smallest doc_id, so documents
    are near copies if their set_ids are equal or linked. Documents without
    shingles have no set_id. Each doc_id must have one text only.
    """
    signed, classes, links = linked_sets(docs, width, percent, every=True)
    members = signed.join(classes.withColumnRenamed("id", "set_id"), "digest", "left").select("doc_id", "n_shingles", "set_id")
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), members


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document by four-word shingles and a similarity of at least 0.85."""
    return near_copy_groups(spark.read.parquet(table_path(data_dir, "documents")), width=4, percent=85)
