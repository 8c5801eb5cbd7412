"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scenecube.session import checkpoint_root


class Scratch:
    """Parquet tables below ``spark.checkpoint.dir``, each in a new folder of its own.

    A written table cuts the lineage: after the loss of an executor its readers
    start again from the files. ``drop`` removes a table that this object wrote
    and that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
        self.folder = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self.count = 0
        self.paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(saved)] = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(saved)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, for any folder that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drop_documents(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``gone``.

    The ids are written first: Spark then knows their size, and where they are few it
    sends them to the documents instead of moving all texts.
    """
    ids = Scratch(docs.sparkSession, "dropped").save(gone.select("doc_id").distinct())
    return docs.join(ids, "doc_id", "left_anti")
