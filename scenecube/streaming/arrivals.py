"""Which products have arrived in a mirror completely, kept by a streaming query over storage listings.

Conversion must not start on a product whose files are still being copied. Each product folder has a
small state with its files in the source and in the mirror; Spark restores it from the
checkpoint after a stop.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from scenecube.functions import names as N

OBJECT_SCHEMA = "root string, key string, size bigint, modified timestamp"
PROGRESS_SCHEMA = "folder string, version bigint, objects bigint, arrived bigint, ready_us bigint"


def progress(known: dict) -> tuple[int, int, int | None]:
    """Number of source objects, how many of them the mirror holds at equal size, and since when it holds all.

    ``known`` has ``{key: [modified, size]}`` for ``source`` and ``mirror``.
    """
    source, mirror = known["source"], known["mirror"]
    arrived = [key for key, (_, size) in source.items() if key in mirror and mirror[key][1] == size]
    ready = len(arrived) == len(source)
    return len(source), len(arrived), max(side[key][0] for key in arrived for side in (source, mirror)) if ready else None


def _follow(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = json.loads(state.get[0]) if state.exists else {"source": {}, "mirror": {}, "version": 0}
    for frame in frames:
        for side, name, at, size in zip(frame["side"], frame["key"], frame["at"], frame["size"]):
            known[side][name] = max(known[side].get(name, [int(at), -1]), [int(at), int(size)])
    known["version"] += 1
    state.update((json.dumps(known),))
    if known["source"]:
        objects, arrived, ready = progress(known)
        yield pd.DataFrame({"folder": [key[0]], "version": [known["version"]], "objects": [objects], "arrived": [arrived],
                            "ready_us": pd.array([ready], "Int64")})


def follow_arrivals(spark: SparkSession, listings: str, source: str, mirror: str, out: str, checkpoint: str,
                    files_per_trigger: int = 1000, available_now: bool = True):
    """Starts the query that appends the progress of products to the Parquet table ``out``; returns the query.

    ``listings`` holds files of ``root, key, size, modified``. The newest listing of a file counts, so the
    order of rows, repeated rows and their division into batches change nothing.
    """
    listed = spark.readStream.schema(OBJECT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(listings)
    files = listed.where(F.col("root").isin(source, mirror)).select(
        N.product_folder("key").alias("folder"), F.when(F.col("root") == source, "source").otherwise("mirror").alias("side"),
        "key", F.unix_micros("modified").alias("at"), "size").where("folder IS NOT NULL")
    followed = files.groupBy("folder").applyInPandasWithState(
        _follow, PROGRESS_SCHEMA, "known string", "append", GroupStateTimeout.NoTimeout)
    writer = followed.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def product_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """The latest progress of each product folder of the source: ``ready_at`` is null until all its objects arrived."""
    latest = F.max_by(F.struct("objects", "arrived", F.timestamp_micros("ready_us").alias("ready_at")), "version")
    return (spark.read.schema(PROGRESS_SCHEMA).parquet(out).groupBy("folder").agg(latest.alias("latest"))
            .select("folder", F.element_at(F.split("folder", "/"), -1).alias("product"), "latest.*"))
