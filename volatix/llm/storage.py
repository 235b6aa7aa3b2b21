"""Shared folders for what jobs write on the way: tables that cut lineage, and files of other formats."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame

from volatix.session import fresh_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in a new shared folder and read back,
    so later steps neither recompute it nor depend on a single executor."""
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_files(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path in it."""
    uri = re.sub(r"^file:/+", "file:///", uri)
    return fs.FileSystem.from_uri(uri if "://" in uri else f"file://{uri}")
