"""Replacing folders of a stored table by new versions, with a defined state after a stop.

New folders are written below ``<root>/_swap/<run>/new`` first. A marker file says that all are
complete; from then on a stopped run is finished by the next one, never taken back. The old
folders stay below ``<root>/_swap/<run>/old`` for whoever looks after the table to delete.
Needs a file system that renames folders in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from scenecube import fs


def new_run(root: str) -> str:
    """A folder for one replacement; new folders go below its ``new`` at their place below ``root``."""
    return f"{root}/_swap/{time.time_ns()}"


def replace_folders(spark: SparkSession, root: str, run: str, folders: DataFrame) -> None:
    """Puts the new folders of ``run`` in place; ``folders(folder)`` has their paths below ``root``."""
    folders.select("folder").write.parquet(f"{run}/folders")
    fs.write_text(spark, f"{run}.ready", "")
    finish_replacing(spark, root)


def finish_replacing(spark: SparkSession, root: str) -> None:
    """Finishes replacements that a stop interrupted. Every writer of the table calls this first."""
    for marker in fs.list_names(spark, f"{root}/_swap", ".ready"):
        run = f"{root}/_swap/{marker.removesuffix('.ready')}"
        for row in spark.read.parquet(f"{run}/folders").toLocalIterator():
            new, place = f"{run}/new/{row.folder}", f"{root}/{row.folder}"
            if fs.exists(spark, new):  # else it is in place already
                if fs.exists(spark, place):
                    _move(spark, place, f"{run}/old/{row.folder}")
                _move(spark, new, place)
        _move(spark, f"{run}.ready", f"{run}.done")


def _move(spark: SparkSession, source: str, target: str) -> None:
    if not fs.rename(spark, source, target):
        raise OSError(f"could not move {source} to {target}")
