"""Skew-safe rolling population standard deviation over the last N rows.

A plain ``Window.partitionBy(symbol).orderBy(ts).rowsBetween(-9, 0)`` puts
every row of one asset in one task; when one asset holds a large share of the
feed that task dominates the job, and a window over the whole feed with no
partition key puts *everything* in one task.

Here rows are cut into ordered chunks instead. Each chunk is processed in its
own window partition, with a *halo*: copies of the N-1 rows that precede the
chunk in the global order. The halo is found without a global sort. Every
chunk contributes its last N-1 rows ("tails") to a small table; ranking that
table shows, for each chunk, which N-1 tail rows come right before it, and an
equi-join on the rank attaches them. The tail table has at most
``(N-1) x chunks`` rows, whatever the data size. Keys that lie in one chunk have
no tails, so the rows themselves are shuffled and sorted once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK = "_chunk"
TASK_ROWS = 1_000_000
_HALO = "_halo"
_TIME, _TIE, _CELL = "_time", "_tie", "_cell"


def tasks_to_sort(spark: SparkSession, n_rows: int) -> int | None:
    """The number of tasks that should sort ``n_rows`` rows.

    It is None as long as Spark's usual number of shuffle partitions keeps a
    task at ``TASK_ROWS`` rows or fewer. More rows take more tasks, since a task
    that cannot sort its rows in memory writes them to disk.
    """
    n_tasks = -(-n_rows // TASK_ROWS)
    return n_tasks if n_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def time_chunks(
    df: DataFrame,
    key_cols: Sequence[str],
    ts_col: str,
    target_rows: int = 1_000_000,
    tie_col: str | None = None,
) -> DataFrame:
    """Add ``_chunk``: 0 for ordinary keys, the number of a slice for hot keys.

    A key with more than ``target_rows`` rows is cut, in the order of ``ts_col``,
    a time or a whole number, into slices of about that many rows and at most
    half as many again, however its times are spread. Rows are counted in cells
    of equal time spans, and only crowded cells are divided further; a single
    crowded time is divided by ``tie_col``, a whole number. Rows alike in both
    stay together, and rows with a null key are in chunk 0. Counts are combined
    before the shuffle, and the driver gets a few for each ``target_rows`` rows
    of a hot key. These few are broadcast, so the rows are not shuffled here.
    """
    return chunks_and_tasks(df, key_cols, ts_col, target_rows, tie_col)[0]


def chunks_and_tasks(
    df: DataFrame,
    key_cols: Sequence[str],
    ts_col: str,
    target_rows: int = 1_000_000,
    tie_col: str | None = None,
) -> tuple[DataFrame, int | None]:
    """``time_chunks`` and the ``n_tasks`` that ``rolling_stddev`` should use for them (see ``tasks_to_sort``)."""
    by_cell = [*key_cols, _CELL]
    time = F.unix_micros(F.col(ts_col)) if isinstance(df.schema[ts_col].dataType, T.TimestampType) else F.col(ts_col).cast("long")
    order = {_TIME: time, _TIE: F.col(tie_col).cast("long") if tie_col else F.lit(0)}
    # Null times and ties come first, as in a window.
    rows = df.withColumns({c: F.coalesce(e, F.lit(-(1 << 62))) for c, e in order.items()}).withColumn(_CELL, F.lit(0).cast("long"))
    spans = [f(c).alias(f"{end}{c}") for c in order for end, f in (("low", F.min), ("high", F.max))]

    def counts(some: DataFrame) -> DataFrame:
        return some.groupBy(*by_cell).agg(F.count(F.lit(1)).alias("n"), *spans)

    def side_table(values: list[tuple], columns: str) -> DataFrame:
        keys = T.StructType([df.schema[c] for c in key_cols])
        fields = [*keys, *T.StructType.fromDDL(f"{_CELL} long, {columns}")]
        return F.broadcast(df.sparkSession.createDataFrame(values, T.StructType(fields)))

    hot = F.col("n") > target_rows
    for c in key_cols:
        hot &= F.col(c).isNotNull()
    n_rows, crowded = counts(rows).agg(F.sum("n"), F.collect_list(F.when(hot, F.struct("*")))).first()
    n_tasks = tasks_to_sort(df.sparkSession, n_rows or 0)
    cells, next_cell = [], 1
    if not crowded:
        return df.withColumn(CHUNK, F.lit(0).cast("long")), n_tasks
    while crowded:
        first, splits = next_cell, []
        for cell in crowded:
            column = _TIME if cell[f"low{_TIME}"] < cell[f"high{_TIME}"] else _TIE
            low, span = cell[f"low{column}"], cell[f"high{column}"] - cell[f"low{column}"]
            width = span // -(-4 * cell["n"] // target_rows) + 1
            splits.append((*(cell[c] for c in by_cell), next_cell, low, width, column == _TIME))
            next_cell += span // width + 1
        within = F.when(F.col("_timed"), F.col(_TIME)).otherwise(F.col(_TIE)) - F.col("_low")
        own = F.coalesce(F.col("_first") + F.floor(within / F.col("_width")), F.col(_CELL))
        divided = rows.join(side_table(splits, "_first long, _low long, _width long, _timed boolean"), by_cell, "left")
        rows = divided.withColumn(_CELL, own).select(rows.columns)
        found, crowded = counts(rows.where(F.col(_CELL) >= first)).collect(), []
        for cell in found:
            divisible = any(cell[f"low{c}"] < cell[f"high{c}"] for c in order)
            (crowded if divisible and 2 * cell["n"] > target_rows else cells).append(cell)
    before, chunks = Counter(), []
    for cell in sorted(cells, key=lambda c: (c[f"low{_TIME}"], c[f"low{_TIE}"])):
        key = tuple(cell[c] for c in key_cols)
        chunks.append((*key, cell[_CELL], before[key] // target_rows))
        before[key] += cell["n"]
    sliced = rows.join(side_table(chunks, f"{CHUNK} long"), by_cell, "left").withColumn(CHUNK, F.coalesce(CHUNK, F.lit(0)))
    return sliced.select(*df.columns, CHUNK), n_tasks


def sequence_chunks(df: DataFrame, seq_col: str, chunk_size: int = 1 << 22) -> DataFrame:
    """Add ``_chunk`` = ``seq div chunk_size`` for a whole-table order on ``seq_col``."""
    return df.withColumn(CHUNK, F.floor(F.col(seq_col) / F.lit(chunk_size)).cast("long"))


def _halo_rows(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    payload: Sequence[str],
    width: int,
) -> DataFrame:
    """The ``width - 1`` rows that precede each chunk, labelled with that chunk.

    Only the last ``width - 1`` rows of every chunk (its tail) can reach into
    a later chunk's windows. Laid out in (chunk, order) sequence, the tail rows
    just before a chunk's first tail row are exactly the rows its first window
    needs, even when earlier chunks are shorter than the window, so one
    window over the tails yields every halo without a join.
    """
    keys = [*partition_cols, CHUNK]
    last_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_cols])
    tails = (
        df.select(*keys, *payload)
        .withColumn("_rd", F.row_number().over(last_first))
        .where(F.col("_rd") <= width - 1)
    )
    in_order = Window.partitionBy(*partition_cols).orderBy(CHUNK, *order_cols) if partition_cols else Window.orderBy(CHUNK, *order_cols)
    before = in_order.rowsBetween(-(width - 1), -1)
    prev_chunk = F.lag(CHUNK).over(in_order)
    marked = tails.select(
        *keys,
        F.collect_list(F.struct(*payload)).over(before).alias("_prev"),
        (prev_chunk.isNull() | (prev_chunk != F.col(CHUNK))).alias("_first"),
    )
    halo = marked.where(F.col("_first")).select(*keys, F.explode("_prev").alias("_h"))
    return halo.select(*partition_cols, CHUNK, *[F.col(f"_h.{c}").alias(c) for c in payload])


def rolling_stddev(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str = "value",
    width: int = 10,
    std_col: str = "rolling_std",
    rows_col: str = "window_rows",
    n_tasks: int | None = None,
) -> DataFrame:
    """Per row: population deviation of the row and the ``width - 1`` before it.

    ``df`` must carry ``_chunk`` (see ``time_chunks`` / ``sequence_chunks``),
    non-decreasing along ``order_cols`` within each partition. ``rows_col`` is
    the number of rows in the window; ``std_col`` is null unless the window
    holds ``width`` rows with non-null values. The output keeps ``_chunk``.
    Chunks are dealt out over ``n_tasks`` tasks, by default as many as Spark takes.
    """
    payload = list(dict.fromkeys([*order_cols, value_col]))
    keys = [*partition_cols, CHUNK]
    cut = df
    if partition_cols:
        # Only the few keys that are cut have later chunks. Without any, Spark drops this branch.
        several = df.where(F.col(CHUNK) > 0).select(*partition_cols).distinct()
        cut = df.join(F.broadcast(several), list(partition_cols), "left_semi")
    halo = _halo_rows(cut, partition_cols, order_cols, payload, width).withColumn(_HALO, F.lit(True))
    rows = df.withColumn(_HALO, F.lit(False)).unionByName(halo, allowMissingColumns=True)
    if n_tasks:
        rows = rows.repartition(n_tasks, *keys)
    frame = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(-(width - 1), 0)
    value = F.col(value_col)
    full: Column = F.count(value).over(frame) == F.lit(width)
    out = (
        rows.withColumn(rows_col, F.count(F.lit(1)).over(frame).cast("int"))
        .withColumn(std_col, F.when(full, F.stddev_pop(value).over(frame)))
        .where(~F.col(_HALO))
        .drop(_HALO)
    )
    return out
