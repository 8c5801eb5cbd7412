"""What is known of each stored scene, kept with the cube for choosing scenes.

``<cube>/_plane_stats`` has the number of no-data pixels and the range of values of every plane. Only
planes of new times are read for it. ``<cube>/_scenes/version=<n>`` joins the sums per scene with the
products' metadata documents.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube import fs
from scenecube.operators import cube as C
from scenecube.sources import metadata as M

NO_DATA = 0
_TIME = ["tile", "year", "band_group", "sensing_time"]


def plane_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every stored plane; those of times without any are added first."""
    path, times = f"{root}/_plane_stats", C.read_times(spark, root).select(*_TIME)
    if fs.exists(spark, path):
        times = times.join(spark.read.parquet(path).select(*_TIME).distinct(), _TIME, "left_anti")
    new = [(r.tile, r.year) for r in times.select("tile", "year").distinct().collect()]
    if new:
        planes = C.read_cube(spark, root, tile_years=new, columns=[*_TIME, "band", "cy", "cx", "pixels"])
        measure_planes(planes, times).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def measure_planes(planes: DataFrame, times: DataFrame) -> DataFrame:
    """Number of no-data pixels and range of values of each plane of ``times``.

    Planes are measured where they are read. An inner join keeps it so: Spark would move a
    semi-join below the measures and shuffle the pixels for it.
    """
    measured = planes.select(
        *_TIME, "band", "cy", "cx",
        (F.size("pixels") - F.size(F.array_remove("pixels", NO_DATA))).cast("bigint").alias("nodata_pixels"),
        F.array_min("pixels").alias("min_value"), F.array_max("pixels").alias("max_value"))
    return measured.join(times.distinct(), _TIME)


def store_scene_metadata(spark: SparkSession, xml: DataFrame, root: str) -> DataFrame:
    """Writes and returns one row per time of the cube at ``root`` with its product's metadata.

    A scene without a readable document keeps its row; a missing or empty element gives null.
    """
    empty = plane_statistics(spark, root).groupBy(*_TIME).agg(F.sum("nodata_pixels").alias("nodata_pixels"))
    found = (C.read_times(spark, root).join(empty, _TIME, "left")
             .join(M.product_documents(xml).drop("path", "spectral"), "product", "left"))
    path = f"{root}/_scenes/version={time.time_ns()}"
    found.select(*_TIME, "product", "time_idx", "start_time", "orbit_direction", "baseline", "cloud_percent",
                 "nodata_pixels").write.parquet(path)
    return spark.read.parquet(path)
