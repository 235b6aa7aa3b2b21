"""Exact search for the vectors with the highest inner product.

Vectors are dealt into shards, each with its own ball tree. A block of queries
walks through several shards in one task and carries its k-th best scores
along, so what one shard has found prunes the next ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volatix.session import table_path

LEAF = 128
NONE = -np.iinfo(np.int64).max


class BallTree:
    """A balanced tree of balls over integer vectors.

    The rows are halved along the widest dimension until at most ``LEAF`` are
    left, so equal rows do no harm. ``levels`` has, from the root down, the
    centre, radius and first row of each ball.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, bounds = np.lexsort((ids,)), [0, len(ids)]
        self.levels = []
        while True:
            centres = np.array([vectors[order[a:b]].mean(axis=0) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
            radii = np.array([
                np.sqrt(((vectors[order[a:b]] - c) ** 2).sum(axis=1).max())
                for a, b, c in zip(bounds[:-1], bounds[1:], centres, strict=True)
            ])
            self.levels.append((centres, radii))
            if max(np.diff(bounds)) <= LEAF:
                break
            halves = [0]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                rows = vectors[order[a:b]]
                axis, middle = int(np.ptp(rows, axis=0).argmax()), (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(rows[:, axis], middle)]
                halves += [a + middle, b]
            bounds = halves
        self.ids, self.vectors, self.bounds = ids[order], vectors[order], bounds

    def search(self, wanted: np.ndarray, queries: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        """Improves ``scores`` and ``found``, the k best of each query so far.

        Every query visits leaves by falling upper bound of the inner product
        and stops when the bound is below its k-th score. Queries that visit
        the same leaf at the same turn are scored together.
        """
        lengths = np.sqrt((queries**2).sum(axis=1))
        alive = np.ones((len(queries), 1), bool)
        for depth, (centres, radii) in enumerate(self.levels):
            if depth:
                alive = np.repeat(alive, 2, axis=1)
            bound = queries @ centres.T + lengths[:, None] * radii
            bound += 1 + 1e-9 * np.abs(bound)
            alive = alive & (bound >= scores[:, -1:])
        bound = np.where(alive, bound, -np.inf)
        visits = np.argsort(-bound, axis=1, kind="stable")
        for turn in range(visits.shape[1]):
            leaf = visits[:, turn]
            limit = bound[np.arange(len(queries)), leaf]
            active = np.flatnonzero((limit >= scores[:, -1]) & (limit > -np.inf))
            if not len(active):
                break
            active = active[np.argsort(leaf[active], kind="stable")]
            for group in np.split(active, np.flatnonzero(np.diff(leaf[active])) + 1):
                a, b = self.bounds[leaf[group[0]]], self.bounds[leaf[group[0]] + 1]
                products = np.rint(queries[group] @ self.vectors[a:b].T).astype(np.int64)
                products[wanted[group, None] == self.ids[None, a:b]] = NONE
                better = (products >= scores[group, -1:]).any(axis=1)
                group, products = group[better], products[better]
                both = np.hstack([scores[group], products])
                names = np.hstack([found[group], np.broadcast_to(self.ids[a:b], products.shape)])
                best = np.lexsort((names, -both), axis=1)[:, : scores.shape[1]]
                scores[group], found[group] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)


def best_inner_products(
    candidates: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192, query_rows: int = 8192, shards_a_task: int = 4
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables have vec_id and vector, an array of whole numbers as double.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, a query is no candidate for itself, and with fewer candidates all
    are returned. Rows with a null id, a null, empty or non-finite vector, or
    another dimension than most, take no part. Repeated query rows count once;
    if they differ in their vectors, the smallest one counts. A repeated
    candidate takes as many places as it has rows. Scores are exact below 2**53.
    Work grows with queries times candidates; a task holds one block of
    queries and one shard at a time.
    """
    sizes = candidates.groupBy(F.size("vector").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").head(1)
    width = sizes[0]["n"] if sizes else 1
    whole = lambda df: df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") == width)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    candidates, queries = whole(candidates), whole(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    parts = max(1, -(-candidates.count() // (shard_rows * shards_a_task)))
    blocks = max(1, -(-queries.count() // query_rows))

    def dealt(df: DataFrame, is_query: bool) -> DataFrame:
        """Every row once for each task that needs it."""
        own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks if is_query else parts))
        other = F.explode(F.sequence(F.lit(0), F.lit((parts if is_query else blocks) - 1)))
        rows = df.select("vec_id", "vector", own.alias("own"), other.alias("other"))
        block, part = ("own", "other") if is_query else ("other", "own")
        return rows.select(F.col(block).cast("long").alias("block"), F.col(part).cast("long").alias("part"), F.lit(0 if is_query else 1).alias("turn"), "vec_id", "vector")

    def search(batches):
        state, ids, rows, held = None, [], [], 0

        def shard():
            nonlocal ids, rows, held
            if held and state is not None:
                BallTree(np.concatenate(ids), np.concatenate(rows)).search(*state)
            ids, rows, held = [], [], 0

        def answers():
            wanted, _, scores, found = state
            row, column = np.nonzero(scores > NONE)
            return pa.RecordBatch.from_arrays(
                [pa.array(wanted[row]), pa.array(found[row, column]), pa.array(scores[row, column])], ["query_id", "vec_id", "score"]
            )

        place = None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("block", "part", "turn")], axis=1).astype(np.int64)
            values = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            names = batch["vec_id"].to_numpy()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                if place is not None and tuple(keys[a]) != place:
                    if place[2] == 0:
                        wanted = np.concatenate(ids)
                        empty = np.full((len(wanted), k), NONE)
                        state, ids, rows, held = (wanted, np.concatenate(rows), empty, empty.copy()), [], [], 0
                    if tuple(keys[a][:2]) != place[:2]:
                        shard()
                        if state is not None:
                            yield answers()
                        state = None
                place = tuple(keys[a])
                for start in range(a, b, shard_rows):
                    stop = min(b, start + shard_rows)
                    ids.append(names[start:stop])
                    rows.append(values[start:stop])
                    held += stop - start
                    if place[2] and held >= shard_rows:
                        shard()
        if place is not None and place[2]:
            shard()
            if state is not None:
                yield answers()

    pairs = dealt(queries, True).unionByName(dealt(candidates, False))
    near = pairs.repartition(parts * blocks, "block", "part").sortWithinPartitions("block", "part", "turn")
    partial = near.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, step: int = 50) -> DataFrame:
    """The five best matches of every ``step``-th embedding among all others, on components coded as floor(256 x)."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    finite = vectors.select("vec_id", "embedding").where(F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))))
    coded = finite.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return best_inner_products(coded, coded.where(F.col("vec_id") % step == 0), k=5)
