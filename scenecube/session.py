"""Session helpers: a recommended configuration and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for this workload. Image rows are large, so the columnar
# reader and Arrow batches are kept small; AQE coalesces the small shuffles of
# metadata joins and splits skewed ones. Column vectors outside the heap let a task read a
# full-size image (120 million pixels in one row) with a 2 GiB heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.columnVector.offheap.enabled": "true",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "scenecube",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session with no
    such setting gets a fresh private folder, which is then registered so later
    calls in the same session agree.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            configured = current
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="scenecube-")
        sc.setCheckpointDir(configured)
        configured = sc.getCheckpointDir() or configured
    return _strip_file_scheme(configured)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared work root."""
    path = os.path.join(checkpoint_root(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")
    if not _is_remote(path):
        os.makedirs(path, exist_ok=True)
    return path


def stable_dir(spark: SparkSession, name: str) -> str:
    """A named folder below the shared work root, reused across calls."""
    path = os.path.join(checkpoint_root(spark), "tables", name)
    if not _is_remote(path):
        os.makedirs(path, exist_ok=True)
    return path


def _strip_file_scheme(path: str) -> str:
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def _is_remote(path: str) -> bool:
    return "://" in path
