"""Incremental cube ingest as a Structured Streaming query.

Band images land as Parquet files in a folder. Each micro-batch stages only
the metadata of its images under ``<cube>/_arrived/batch=<id>`` together with
where each image lies (landing file and row), so pixels are never copied; a
replay stages a second copy of that metadata, whose images the append drops as
repeats. Then every time whose group is complete among all arrived images and
not yet stored is appended with :func:`cube_append`, the earliest-arriving
product winning; its pixels are read from the landing files of just those
images. The cube's own time axis is the state, so there is no watermark: a
scene that arrives hundreds of days late is still added. Progress is
checkpointed, and a restart resumes from the checkpoint. Landed files must
stay in place, as they hold the pixels of scenes that are not complete yet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube.functions import names as N
from scenecube.operators import cube as C
from scenecube.operators.common import bounded_broadcast
from scenecube.sources import rasters as R

RASTER_SCHEMA = R.RASTER_SCHEMA
STAGED_SCHEMA = ("path string, product string, band string, crs string, transform string, height int, "
                 "width int, modified timestamp, _file string, _row long")


def _arrived(spark: SparkSession, cube_root: str) -> DataFrame:
    return (spark.read.schema(STAGED_SCHEMA + ", batch long, attempt string")
            .option("basePath", f"{cube_root}/_arrived").parquet(f"{cube_root}/_arrived"))


def landed_pixels(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Raster rows, pixels included, of the images at ``rows`` (``_file``, ``_row``).

    Only the landing files named in ``rows`` are opened, and the wanted rows
    are picked by position with a size-checked broadcast.
    """
    files = [r._file for r in rows.select("_file").distinct().collect()]
    if not files:
        return spark.createDataFrame([], RASTER_SCHEMA)
    landed = spark.read.schema(RASTER_SCHEMA).parquet(*files)
    meta = landed.metadataColumn("_metadata")
    landed = landed.withColumn("_file", meta.getField("file_path")).withColumn("_row", meta.getField("row_index"))
    return landed.join(bounded_broadcast(rows.select("_file", "_row").distinct()), ["_file", "_row"],
                       "left_semi").drop("_file", "_row")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, layout: DataFrame, cube_root: str) -> None:
    """Stage the metadata of one micro-batch and append every time it completes."""
    # A replayed batch is staged again under a new attempt; repeated images are
    # dropped by the append, so the replay adds nothing.
    attempt = uuid.uuid4().hex[:12]
    stage = f"{cube_root}/_arrived/batch={batch_id}/attempt={attempt}"
    batch.drop("pixels").write.mode("errorifexists").parquet(stage)
    arrived = _arrived(spark, cube_root)
    # Only images sharing a tile and sensing second with this batch can change
    # what is stored, so earlier arrivals are read for those keys alone.
    keys = spark.read.schema(STAGED_SCHEMA).parquet(stage).select(
        N.product_tile("product").alias("_t"), N.product_sensing_time("product").alias("_s")).distinct()
    meta = (arrived.withColumn("_t", N.product_tile("product")).withColumn("_s", N.product_sensing_time("product"))
            .join(bounded_broadcast(keys), ["_t", "_s"], "left_semi").drop("_t", "_s"))

    def planes_of(plan: DataFrame) -> DataFrame:
        # Pixels of the planned products only, read where they landed.
        rows = meta.join(bounded_broadcast(plan.select("product").distinct()), "product", "left_semi")
        return C.planes_for_plan(landed_pixels(spark, rows), layout, plan)

    images = meta.drop("_file", "_row", "batch", "attempt").withColumn("pixels", F.lit(None).cast("array<int>"))
    C.cube_append(spark, images, layout, cube_root, order="arrival", planes_of=planes_of)


def cube_ingest_stream(spark: SparkSession, landing: str, layout: DataFrame, cube_root: str, checkpoint: str,
                       files_per_trigger: int = 1000, available_now: bool = True):
    """Start the streaming ingest from ``landing`` into the cube at ``cube_root``.

    Each micro-batch takes at most ``files_per_trigger`` landed files, which
    bounds its size. With ``available_now`` the query processes what has
    landed and stops; otherwise it keeps running. Returns the streaming query.
    """
    src = (spark.readStream.schema(RASTER_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(landing)
           .withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index")))
    writer = (src.writeStream.foreachBatch(lambda df, i: ingest_batch(spark, df, i, layout, cube_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
