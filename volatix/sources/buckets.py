"""A stored table whose changes rewrite only the parts that they touch.

Rows lie in buckets: by the hash of some columns and, if given, by an area such
as the month. A change writes new folders for its buckets, then adds one small
record to the table's log, which says where each bucket lies from then on. So
buckets without new rows keep their files, a change that stops part-way leaves
the table as it was, and one that is already in the log is not applied again.
Replaced files stay where they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AREA, HASH = "_area", "_hash"
FEWEST, GROWTH, MOST_PIECES = 8, 4, 16


@dataclass
class State:
    """What the log says: the folders of each bucket, the numbers of hashes and rows, and the applied batches."""

    places: dict[str, list[str]] = field(default_factory=dict)
    hashes: int = 0
    rows: int = 0
    batches: set[str] = field(default_factory=set)
    version: int = 0


class Log:
    """Small records, each added by one atomic write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def records(self) -> list[dict]:
        try:
            return [json.loads(r["value"]) for r in self.spark.read.text(self.path).collect()]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def add(self, record: dict) -> None:
        self.spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode("append").text(self.path)


def replacing(keys: Sequence[str], derived: dict[str, Column] | None = None) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A way to merge: rows take the place of all old ones with the same ``keys``, some of which may be ``derived``."""

    def combine(old: DataFrame, rows: DataFrame) -> DataFrame:
        given = rows.withColumns(derived or {}).select(*keys).distinct()
        return old.withColumns(derived or {}).join(given, list(keys), "left_anti").select(old.columns).unionByName(rows)

    return combine


class BucketedTable:
    """A table of ``schema`` at ``root``, bucketed by the hash of ``keys`` and by ``area``.

    Buckets are meant to hold about ``bucket_rows`` rows; a table that has
    outgrown them is dealt anew into ``GROWTH`` times as many. An area is a short
    text of letters, digits and dashes. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str, keys: Sequence[str | Column], area: Column | None = None, bucket_rows: int = 1_000_000):
        self.spark, self.root, self.keys, self.log = spark, root.rstrip("/"), list(keys), Log(spark, f"{root.rstrip('/')}/log")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.area, self.bucket_rows = (F.lit("all") if area is None else area.cast("string")), bucket_rows
        self.fewest = FEWEST if area is None else 1

    def state(self) -> State:
        """The current state; the log has one record of bucket names for each change."""
        state = State()
        for record in sorted(self.log.records(), key=lambda r: r["version"]):
            if record["hashes"] != state.hashes:
                state.places, state.hashes, state.rows = {}, record["hashes"], 0
            for bucket in record["replaced"]:
                state.places.pop(bucket, None)
            for bucket in record["written"]:
                state.places.setdefault(bucket, []).append(record["folder"])
            state.rows += record["rows"]
            state.batches.add(record["batch"])
            state.version = record["version"]
        return state

    def has_batch(self, batch: str) -> bool:
        return batch in self.state().batches

    def read(self, buckets: set[str] | None = None) -> DataFrame:
        """The rows of the whole table, or of some buckets."""
        return self._read(self.state(), buckets)

    def _read(self, state: State, buckets: set[str] | None) -> DataFrame:
        paths = [f"{self.root}/{folder}/{bucket}" for bucket, folders in state.places.items() if buckets is None or bucket in buckets for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self._nothing()

    def _nothing(self) -> DataFrame:
        # Spark knows that no row can pass, and leaves out joins and unions with it.
        return self.spark.createDataFrame([], self.schema).where(F.lit(False))

    def _placed(self, rows: DataFrame, hashes: int) -> DataFrame:
        return rows.withColumns({AREA: F.coalesce(self.area, F.lit("none")), HASH: F.pmod(F.xxhash64(*self.keys), F.lit(hashes))})

    def read_touched(self, rows: DataFrame) -> DataFrame:
        """All rows in the buckets that ``rows`` belong to."""
        state = self.state()
        return self._read(state, self._touched(rows, state.hashes) if state.hashes else None)

    def _touched(self, rows: DataFrame, hashes: int) -> set[str]:
        return {f"{AREA}={r[AREA]}/{HASH}={r[HASH]}" for r in self._placed(rows, hashes).select(AREA, HASH).distinct().collect()}

    def _write(self, rows: DataFrame, state: State, hashes: int, replaced: set[str], batch: str) -> None:
        folder = f"v{state.version + 1}-{uuid.uuid4().hex[:12]}"
        # Rebalancing also splits a bucket that is far larger than the others.
        placed = self._placed(rows.select(self.schema.names), hashes).hint("rebalance", F.col(AREA), F.col(HASH))
        placed.write.partitionBy(AREA, HASH).parquet(f"{self.root}/{folder}")
        stored = self.spark.read.schema(self.schema).parquet(f"{self.root}/{folder}")
        written = sorted({"/".join(file.split("/")[-3:-1]) for file in stored.inputFiles()})
        more = stored.count() - (self._read(state, replaced).count() if replaced else 0)
        record = {"version": state.version + 1, "batch": batch, "hashes": hashes, "folder": folder, "replaced": sorted(replaced), "written": written, "rows": more}
        self.log.add(record)

    def _ready(self, rows: DataFrame) -> State:
        """The state before a change, after dealing the table anew if it has outgrown its buckets."""
        state = self.state()
        if not state.hashes:
            state.hashes = self.fewest
            n, areas = self._placed(rows, 1).agg(F.count(F.lit(1)), F.count_distinct(AREA)).first()
            while n > GROWTH * self.bucket_rows * state.hashes * areas:
                state.hashes *= GROWTH
        elif state.rows > GROWTH * self.bucket_rows * max(state.hashes, len(state.places)):
            self._write(self._read(state, None), state, state.hashes * GROWTH, set(), f"layout-{state.version}")
            state = self.state()
        return state

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], batch: str, within: DataFrame | None = None) -> None:
        """Replaces the buckets of ``rows`` by ``combine(old rows of these buckets, rows)``.

        Rows that belong together must share ``keys`` and area. A ``batch`` that
        was applied before is skipped. Where ``rows`` take much work, ``within``
        gives rows that are simply read and lie in the same buckets; then the
        others are worked out only once.
        """
        within = rows if within is None else within
        state = self._ready(within)
        if batch not in state.batches:
            touched = self._touched(within, state.hashes)
            if not touched:
                self.log.add({"version": state.version + 1, "batch": batch, "hashes": state.hashes, "folder": None, "replaced": [], "written": [], "rows": 0})
                return
            self._write(combine(self._read(state, touched), rows), state, state.hashes, touched, batch)

    def append(self, rows: DataFrame, batch: str, within: DataFrame | None = None) -> None:
        """Adds ``rows`` without reading old ones; buckets in many pieces are written as one again.

        ``within`` is as in ``merge``.
        """
        within = rows if within is None else within
        state = self._ready(within)
        if batch not in state.batches:
            worn = {b for b, folders in state.places.items() if len(folders) >= MOST_PIECES}
            worn = worn and worn & self._touched(within, state.hashes)
            self._write(rows.unionByName(self._read(state, worn)) if worn else rows, state, state.hashes, worn, batch)
