"""Ranked search for the documents that share the weightiest terms with short query texts.

Documents are searched in shards, each with posting lists of the queries' terms
and their impacts. The terms of a query go in pairs of similar frequency. For
each pair the shard's index also goes through the documents that hold both
terms and stores their highest joint impact, which is often far below the sum of
the two single maxima. What the remaining pairs can add at most then decides
which documents are looked at: first no new documents, later none at all.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volatix.llm.storage import stored
from volatix.session import table_path

LETTERS = bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
FOLDED = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in LETTERS else 0x20 for b in range(256))
QUERY_BYTES = 1 << 21
SHARD_DOCUMENTS = 1 << 14
SHARD_POSTINGS = 1 << 23
LENGTH_SHARE = 25


def terms_of(text: bytes | None) -> list[bytes]:
    """The runs of ASCII letters, digits and all characters beyond ASCII, with A to Z in lower case."""
    return (text or b"").translate(FOLDED).split()


class Shard:
    """Posting lists (places and impacts) of some documents, and the bounds of single terms and pairs."""

    def __init__(self, ids: np.ndarray, places: np.ndarray, terms: np.ndarray, impacts: np.ndarray, pairs: list[tuple[int, int]]):
        self.ids = ids
        order = np.argsort(terms, kind="stable")
        terms, places, impacts = terms[order], places[order], impacts[order]
        starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else np.empty(0, np.int64)
        ends = np.append(starts[1:], len(terms))
        self.lists = {int(terms[a]): (places[a:b], impacts[a:b]) for a, b in zip(starts, ends)}
        most = {term: int(impacts.max()) for term, (_, impacts) in self.lists.items()}
        self.bounds, of_one, before = {}, np.zeros(len(ids), np.int64), None
        for one, two in sorted(pairs):
            bound = max(most.get(one, 0), most.get(two, 0))
            if one in most and two in most:
                if one != before:
                    of_one[:] = 0
                    of_one[self.lists[one][0]] = self.lists[one][1]
                    before = one
                places, impacts = self.lists[two]
                first = of_one[places]
                bound = max(bound, int(np.where(first > 0, first + impacts, 0).max()))
            self.bounds[one, two] = bound

    def search(self, pairs: list[tuple[int, int]], k: int, scores: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``scores`` and ``found``, the best documents so far, with those of the shard taken in."""
        pairs = sorted(pairs, key=lambda pair: -self.bounds[pair])
        left = np.cumsum([0, *(self.bounds[pair] for pair in reversed(pairs))])[::-1].tolist()
        least = int(scores[k - 1]) if len(scores) >= k else 1
        total, turn = np.zeros(len(self.ids), np.int64), 0
        while turn < len(pairs) and left[turn] >= least:
            for term in pairs[turn]:
                if term in self.lists:
                    places, impacts = self.lists[term]
                    total[places] += impacts
            turn += 1
            if len(total) >= k:
                least = max(least, int(np.partition(total, -k)[-k]))
        able = np.flatnonzero((total > 0) & (total + left[turn] >= least))
        for pair, rest in zip(pairs[turn:], left[turn + 1 :]):
            for term in pair:
                if term in self.lists:
                    places, impacts = self.lists[term]
                    at = np.minimum(np.searchsorted(places, able), len(places) - 1)
                    total[able] += np.where(places[at] == able, impacts[at], 0)
            able = able[total[able] + rest >= least]
        scores, found = np.append(scores, total[able]), np.append(found, self.ids[able])
        best = np.lexsort((found, -scores))[:k]
        return scores[best], found[best]


def best_of_block(docs: DataFrame, items: list[tuple[int, bytes]], k: int) -> DataFrame:
    """The best documents (item_id, doc_id, score) of each task for ``items``, whose terms all tasks hold."""
    wanted = [Counter(terms_of(text)) for _, text in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}

    def count(batches):
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch["text"].to_pylist():
                words = terms_of(text)
                known = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
                own, n = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(own)
                times.append(n.astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int32), *x]))) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    counted = stored(docs.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0"), "lexical-search")
    whole = counted.agg(F.count("*").alias("n"), F.coalesce(F.sum("n"), F.lit(1)).alias("length")).head()
    # One row for each different term of the block's queries.
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * whole["n"] + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)

    def paired(terms: Counter) -> list[tuple[int, int]]:
        """All occurrences in pairs of similar frequency; -1 stands for none."""
        row = sorted((numbers[t] for t in terms.elements()), key=lambda i: (holders.get(i, 0), i))
        return [tuple(sorted(pair)) for pair in zip(row[::2], [*row[1::2], *[-1] * (len(row) % 2)], strict=True)]

    queries = [paired(terms) for terms in wanted]
    pairs = sorted({pair for query in queries for pair in query})

    def search(batches):
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        held, documents, postings = [], 0, 0

        def shard():
            table = pa.concat_tables(held).combine_chunks()
            lists, n = table["terms"].combine_chunks(), table["n"].to_numpy()
            places = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
            terms, times = lists.flatten().to_numpy(), table["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * n * whole["n"] // whole["length"]
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[places]))
            index = Shard(table["doc_id"].to_numpy(), places, terms, impacts, pairs)
            for i, query in enumerate(queries):
                best[i] = index.search(query, k, *best[i])

        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_DOCUMENTS):
                part = batch.slice(start, SHARD_DOCUMENTS)
                held.append(pa.Table.from_batches([part]))
                documents, postings = documents + part.num_rows, postings + len(part["terms"].flatten())
                if documents >= SHARD_DOCUMENTS or postings >= SHARD_POSTINGS:
                    shard()
                    held, documents, postings = [], 0, 0
        if held:
            shard()
        sizes = [len(scores) for scores, _ in best]
        columns = [np.repeat([key for key, _ in items], sizes), *(np.concatenate([np.empty(0, np.int64), *(b[i] for b in best)]) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) with the highest scores for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, a whole number above 0;
    equal scores go by doc_id. Rare terms weigh more, repeated ones add less and
    less, and long documents score lower. A null text has no terms, and without
    documents or common terms an item has no rows. Rows without an id take no
    part. Repeated rows of ``docs`` are documents of their own; the texts of one
    item_id count as one text. Items go in blocks of about ``QUERY_BYTES`` of text,
    each of which reads the documents once.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    items = items.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    items = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").cast("binary").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 8), F.lit(0))).head()[0]
    blocks, partial = size // QUERY_BYTES + 1, None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        found = best_of_block(docs, [(r["item_id"], bytes(r["text"])) for r in own.orderBy("item_id").collect()], k)
        partial = partial.unionByName(found) if partial else found
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark text best."""
    read = lambda name: spark.read.parquet(table_path(data_dir, name))
    return ranked_documents(read("documents"), read("benchmark"), k=20)
