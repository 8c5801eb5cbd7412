"""Small file-system helpers that work for any Hadoop-supported path."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def status_text(spark: SparkSession, path: str) -> str:
    """``path:total bytes:latest modification`` over the files below ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return f"{path}:missing"
    summary = fs.getContentSummary(p)
    latest = 0
    files = fs.listFiles(p, True)
    while files.hasNext():
        latest = max(latest, files.next().getModificationTime())
    return f"{fs.makeQualified(p).toString()}:{summary.getLength()}:{latest}"


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    q = spark._jvm.org.apache.hadoop.fs.Path(dst)
    parent = q.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(p, q))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_names(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the files directly in ``folder`` ending with ``suffix`` (one listing call)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isFile() and s.getPath().getName().endswith(suffix))


def open_input(path: str):
    """A seekable binary file for a local path or any URI pyarrow can open (HDFS, S3, ...).

    Used inside tasks, where the JVM's file system is not at hand; ``zipfile``
    reads archives through it with range reads.
    """
    if "://" not in path or path.startswith("file://"):
        return open(path[len("file://"):] if path.startswith("file://") else path, "rb")
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


@contextmanager
def whole_file(path: str) -> Iterator:
    """A binary file for writing, at a local path or URI, that gets its name only when it is complete.

    It then replaces an older one. Used inside tasks, like :func:`open_input`; data can only be appended.
    """
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    partial = f"{inner}.part-{uuid.uuid4().hex[:8]}"
    filesystem.create_dir(os.path.dirname(inner), recursive=True)
    try:
        with filesystem.open_output_stream(partial) as out:
            yield out
    except BaseException:
        filesystem.delete_file(partial)
        raise
    filesystem.move(partial, inner)
