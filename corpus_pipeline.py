"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps; ``run``
writes every stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.llm.near_copies import near_copy_groups
from volatix.llm.packing import pack_documents
from volatix.llm.quality_rules import judge_documents
from volatix.llm.storage import stored
from volatix.llm.word_passages import without_repeated_passages
from volatix.session import table_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the base counts or the rules learned from the labels.

    Rows come from an array that is null for rejected ones: a filter would move
    below the counts, and their expressions would repeat in it many times over.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    rows = docs.select("doc_id", "text", F.struct("*").alias("_row"))
    return judge_documents(rows, labels).select(F.inline(F.when(F.col("kept"), F.array("_row"))))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    others = near_copy_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 50 words and more that an earlier document has; a
    document of which nothing is left goes."""
    cut = without_repeated_passages(docs.withColumns({"_row": F.struct("*")}).select("doc_id", "text", "_row"))
    left = cut.where("n_removed = 0 or n_removed < n_words")
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[own[c].alias(c) if c in own else F.col("_row")[c].alias(c) for c in docs.columns])


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_of_each_group),
    ("repeated passages", new_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
