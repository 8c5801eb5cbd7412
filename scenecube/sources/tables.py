"""Readers for the raw input tables, one Parquet dataset per name in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the workload.
TABLES = (
    "catalog_items", "storage_objects", "product_xml", "band_rasters", "patch_requests",
    "run_logs", "archive_entries", "range_requests", "band_layout",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``spark.read.parquet`` of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def load_rasters(spark: SparkSession, folder: str) -> DataFrame:
    """Band images. Columns other than ``pixels`` are cheap to read on their own."""
    return load(spark, folder, "band_rasters")


def fingerprint(spark: SparkSession, folder: str, names) -> str:
    """A text that changes when any of the named inputs is rewritten.

    Sizes and modification times come from the Hadoop file system, so local,
    HDFS and object-store folders are handled alike.
    """
    import hashlib

    from scenecube import fs
    parts = [fs.status_text(spark, table_path(folder, name)) for name in names]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
