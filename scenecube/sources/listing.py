"""File listings of storage roots as a DataFrame, listed in parallel.

Unlike Spark's ``binaryFile`` source this keeps empty files and names starting
with ``_`` or ``.``, and reads no file contents. Folders are listed level by level, each
level by many tasks, until there are enough folders to share out; tasks then list
those with all that lies below them.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube import session

LISTING_SCHEMA = "root string, key string, size bigint, modified timestamp"
_ENTRY_SCHEMA = f"{LISTING_SCHEMA}, is_dir boolean"
_ARROW = pa.schema([("root", pa.string()), ("key", pa.string()), ("size", pa.int64()),
                    ("modified", pa.timestamp("us", tz="UTC")), ("is_dir", pa.bool_())])


def _filesystem(root: str):
    from pyarrow import fs as pafs
    if "://" not in root or root.startswith("file://"):
        return pafs.LocalFileSystem(), root[len("file://"):] if root.startswith("file://") else root
    return pafs.FileSystem.from_uri(root)


def _list(recursive: bool):
    """What lies in each folder (``root, key``), or in it and all folders below."""
    def run(batches):
        from pyarrow import fs as pafs
        for b in batches:
            for root, folder in zip(b.column("root").to_pylist(), b.column("key").to_pylist()):
                filesystem, base = _filesystem(root)
                base = base.rstrip("/")
                found = filesystem.get_file_info(pafs.FileSelector(f"{base}/{folder}", recursive=recursive, allow_not_found=True))
                kind = [i.type.name for i in found]
                yield pa.record_batch([
                    pa.array([root] * len(found), pa.string()), pa.array([i.path[len(base):].lstrip("/") for i in found], pa.string()),
                    pa.array([i.size for i in found], pa.int64()), pa.array([i.mtime for i in found], _ARROW.field("modified").type),
                    pa.array([k == "Directory" for k in kind])], schema=_ARROW)

    return run


def list_objects(spark: SparkSession, roots, partitions: int | None = None) -> DataFrame:
    """Every file below ``roots`` with its size and modification time, one row per file.

    ``partitions`` is the number of tasks that folders are shared out to.
    """
    tasks = partitions or spark.sparkContext.defaultParallelism * 4
    folders = spark.createDataFrame([(root, "") for root in roots], "root string, key string")
    work, levels = session.work_dir(spark, "listing"), []
    while folders.limit(tasks).count() < tasks:
        path = f"{work}/{len(levels)}"
        folders.repartition(tasks, "root", "key").mapInArrow(_list(False), _ENTRY_SCHEMA).write.parquet(path)
        levels.append(spark.read.schema(_ENTRY_SCHEMA).parquet(path))
        folders = levels[-1].filter("is_dir")
        if not folders.limit(1).count():
            break
    else:
        levels.append(folders.repartition(tasks, "root", "key").mapInArrow(_list(True), _ENTRY_SCHEMA))
    return reduce(DataFrame.unionByName, levels).filter(~F.col("is_dir")).drop("is_dir")
