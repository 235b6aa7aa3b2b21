"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "volatix.output.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "volatix", driver_memory: str = "16g"
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when the session has none (a laptop or a test) is a private folder
    created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = tempfile.mkdtemp(prefix="volatix-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables when no explicit path is given.

    ``volatix.output.dir`` wins; otherwise a ``volatix`` folder beside the
    shared checkpoint folder is used, so written tables survive executor loss.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/volatix"


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None, data_dir: str | None = None) -> str:
    """The folder a job writes to: ``out_dir`` if given, else
    ``<output_root>/<job>/<input key>``, where the input key is a short hash of
    ``data_dir`` -- so stateful jobs (streams, merges) over different inputs
    never share progress or tables."""
    if out_dir:
        return out_dir.rstrip("/")
    key = hashlib.sha1((data_dir or "").rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{key}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the output root, for one-off runs."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """The folder of a job that writes whole tables: ``out_dir`` if given, whose
    tables a rerun replaces; else a new one, so that what earlier runs returned
    stays readable."""
    return out_dir.rstrip("/") if out_dir else fresh_dir(spark, job)


def table_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` in ``data_dir`` (a parquet file or folder)."""
    return os.path.join(data_dir.rstrip("/"), f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"
