"""Reading CSV files of any size in many tasks, with each row's place in its file.

A large file is cut into splits. Whether a split starts inside a quoted text, and
how many records come before it, follows from counts of line ends and quotation
marks in the splits before it. So every record gets its exact number although no
task reads the whole file, and texts may hold line breaks.

Cells are read as text first. Spellings of a missing value become null, then the
declared types apply. A record that does not fit is marked, and stops nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volatix.session import checkpoint_dir, fresh_dir
from volatix.sources.sinks import write_table

# How a missing number or time may be written.
MISSING = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
ROW, FILE, PROBLEM, RECORD = "_row", "_file", "_problem", "_record"
_OPTIONS = {
    "escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": "", "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1",
}
_SPLIT = "split long, lines long, ends long, quotes long"
_LINE = f"split long, {ROW} long, line long, text string, whole boolean"


def _split_runs(batches, columns: Sequence[str]):
    """The rows of each split in each batch, the split's running state, and whether the split goes on."""
    split, state = None, None
    for batch in batches:
        keys = batch["split"].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if keys[a] != split:
                split, state = keys[a], dict.fromkeys(columns, 0)
            yield batch.slice(a, b - a), state


def numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """``(_file, _row, text)``: the records of the CSV files at ``path``, numbered in each file from 0.

    Records end at a line feed outside quotation marks. The header counts too,
    as do blank lines, which are left out.
    """
    source = F.struct("_metadata.file_path", "_metadata.file_block_start")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64(source).alias("split"), F.col("_metadata.file_path").alias(FILE), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("text")
    )
    marks = (F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))).cast("long").alias("marks")

    def count(batches):
        for part, state in _split_runs(batches, ["quotes"]):
            quotes = state["quotes"] + np.cumsum(part["marks"].to_numpy())
            state["quotes"] = int(quotes[-1])
            outside = int((quotes % 2 == 0).sum())
            row = [int(part["split"][0].as_py()), len(quotes), outside, int(part["marks"].to_numpy().sum())]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in row], ["split", "lines", "ends", "quotes"])

    counted = lines.select("split", marks).mapInArrow(count, _SPLIT).groupBy("split").agg(*[F.sum(c).alias(c) for c in ("lines", "ends", "quotes")])
    splits = lines.select("split", FILE, "start").distinct()
    before = Window.partitionBy(FILE).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0))
    placed = counted.join(splits, "split").withColumn("inside", total("quotes") % 2)
    # A split that starts inside a quoted text has its record ends where it would otherwise have none.
    placed = placed.withColumn("records", F.when(F.col("inside") == 0, F.col("ends")).otherwise(F.col("lines") - F.col("ends")))
    # One row for each split of the input: a file name and a few numbers for about 128 MB. Stored, so that lines are counted once.
    checkpoint_dir(spark)
    placed = placed.withColumns({"first": total("records"), "above": total("lines")}).checkpoint()
    places = placed.select("split", "inside", "first", "above")
    files = F.broadcast(placed.select("split", FILE))

    def number(batches):
        for part, state in _split_runs(batches, ["quotes", "ends", "lines"]):
            own = part["marks"].to_numpy()
            after = part["inside"].to_numpy() + state["quotes"] + np.cumsum(own)
            ends = state["ends"] + np.cumsum(after % 2 == 0)
            rows = part["first"].to_numpy() + ends - (after % 2 == 0)
            place = part["above"].to_numpy() + state["lines"] + np.arange(len(own))
            state.update(quotes=state["quotes"] + int(own.sum()), ends=int(ends[-1]), lines=state["lines"] + len(own))
            whole = ((after - own) % 2 == 0) & (after % 2 == 0)
            yield pa.RecordBatch.from_arrays([part["split"], pa.array(rows), pa.array(place), part["text"], pa.array(whole)], ["split", ROW, "line", "text", "whole"])

    def numbered(some: DataFrame) -> DataFrame:
        return lines.select("split", "text", marks).join(F.broadcast(some), "split").mapInArrow(number, _LINE).join(files, "split")

    # Only splits with line ends inside quotation marks have records of several lines.
    broken = numbered(places.join(placed.where("inside = 1 or ends < lines").select("split"), "split", "left_semi")).where("not whole")
    parts = F.array_sort(F.collect_list(F.struct("line", "text")))
    joined = broken.groupBy(FILE, ROW).agg(F.array_join(F.transform(parts, lambda part: part["text"]), "\n").alias("text"))
    text = F.when(F.endswith("text", F.lit("\r")), F.regexp_replace("text", "\r$", "")).otherwise(F.col("text"))
    return numbered(places).where("whole").select(FILE, ROW, "text").unionByName(joined).withColumn("text", text).where(F.trim("text") != "")


def read_csv_rows(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = True, missing: Sequence[str] = MISSING, missing_in: Sequence[str] | None = None
) -> DataFrame:
    """All records of the CSV files at ``path`` under ``schema``, with what is wrong with them.

    Columns are taken by position. ``missing`` lists the texts that mean null in
    the columns ``missing_in``, by default all but texts, so a symbol ``NA`` stays
    a symbol. Added columns: ``_file``; ``_row``, the place among the file's data
    rows, from 0; ``_problem``, null for a good row, else why it cannot be read;
    and ``_record``, the record as it was written. An empty text is null.
    """
    texts = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(schema))]).add(RECORD, "string")
    first = int(header)
    records = numbered_records(spark, path).where(F.col(ROW) >= first)
    parsed = F.from_csv("text", texts.simpleString()[7:-1].replace(":", " "), {**_OPTIONS, "columnNameOfCorruptRecord": RECORD})
    # Most records need no CSV parser, which takes far longer than cutting a text at its commas.
    special = F.lit(False)
    for mark in ('"', "\r", "\0"):
        special |= F.contains("text", F.lit(mark))
    records = records.withColumn("parts", F.when(~special, F.split("text", ",")))
    part = [F.get("parts", F.lit(i)) for i in range(len(schema))]
    cut = F.struct(*[F.when(p != "", p).alias(f"c{i}") for i, p in enumerate(part)], F.when(F.size("parts") != len(schema), F.col("text")).alias(RECORD))
    cells = records.select(FILE, ROW, "text", F.when(F.col("parts").isNotNull(), cut).otherwise(parsed).alias("cell"))
    columns, faults = [], [F.when(F.col("cell")[RECORD].isNotNull(), F.lit(f"not {len(schema)} fields"))]
    for i, field in enumerate(schema):
        cell: Column = F.col("cell")[f"c{i}"]
        is_text = isinstance(field.dataType, T.StringType)
        if (field.name in missing_in) if missing_in is not None else not is_text:
            cell = F.when(~F.trim(cell).isin(*missing), cell)
        value = cell if is_text else F.trim(cell).try_cast(field.dataType)
        columns.append(value.alias(field.name))
        if not is_text:
            faults.append(F.when(cell.isNotNull() & value.isNull(), F.lit(f"{field.name} is no {field.dataType.simpleString()}")))
    return cells.select(*columns, FILE, (F.col(ROW) - first).alias(ROW), F.coalesce(*faults).alias(PROBLEM), F.col("text").alias(RECORD))


def set_aside(rows: DataFrame, path: str) -> DataFrame:
    """Writes the unreadable rows of ``read_csv_rows`` as text with their place and reason; returns the others.

    All rows are stored first, so the files are read and parsed once, however
    often the result is used.
    """
    record = F.when(F.col(PROBLEM).isNotNull(), F.col(RECORD)).alias(RECORD)
    stored = write_table(rows.select(*[c for c in rows.columns if c != RECORD], record), fresh_dir(rows.sparkSession, "csv_rows"))
    write_table(stored.where(F.col(PROBLEM).isNotNull()).select(FILE, ROW, PROBLEM, RECORD), path)
    return stored.where(F.col(PROBLEM).isNull()).drop(PROBLEM, RECORD)
