"""Bringing a stored cube up to date with reprocessed versions of its scenes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube import fs
from scenecube.functions import names as N
from scenecube.operators import cube as C
from scenecube.operators import swap
from scenecube.sources import rasters as R

_FOLDER = ["tile", "year", "band_group"]
_SCENE = [*_FOLDER, "sensing_time"]


def newest_versions(rasters: DataFrame, layout: DataFrame) -> DataFrame:
    """The newest product of each scene, among those with every band of the group.

    Versions are ordered by processing baseline, then generation time, then name, as text.
    """
    version = F.struct(N.name_token("product", 4), N.name_token("product", 7), "product")
    groups = C.group_completeness(R.image_catalog(rasters, layout), layout)
    return (groups.where("complete AND tile IS NOT NULL AND sensing_time IS NOT NULL")
            .groupBy(*_SCENE).agg(F.max_by("product", version).alias("newest")))


def cube_reprocess(spark: SparkSession, rasters: DataFrame, layout: DataFrame, root: str) -> DataFrame:
    """Replaces stored scenes by their newest version; returns ``tile, year, band_group, sensing_time,
    previous_product, product, time_idx, ct`` of those replaced.

    Places on the time axis stay, and so does every other scene. All planes of a scene lie in the folder
    of its tile, year and band group. Such folders are written anew, the other planes copied, and then
    change places with the old ones, so no scene ever mixes versions; the next writer finishes what
    a stop interrupts. Folders without a replaced scene are not touched. A second run replaces nothing.
    """
    swap.finish_replacing(spark, root)
    run, stored = swap.new_run(root), C.read_times(spark, root)
    (stored.join(newest_versions(rasters, layout), _SCENE).where("product <> newest")
     .select(*_SCENE, F.col("product").alias("previous_product"), F.col("newest").alias("product"), "time_idx", "ct")
     .write.parquet(f"{run}/changes"))
    changes = spark.read.parquet(f"{run}/changes")
    if changes.isEmpty():
        return changes
    scenes, folders = changes.select(*_SCENE), changes.select(*_FOLDER).distinct()
    kept = C.read_cube(spark, root).join(folders, _FOLDER, "left_semi").join(scenes, _SCENE, "left_anti")
    new = C.planes_for_plan(rasters, layout, changes.drop("previous_product"))
    C.write_planes(kept.select(*C.CUBE_COLUMNS).unionByName(new), f"{run}/new")
    replaced = changes.select(*stored.columns)
    stored.join(scenes, _SCENE, "left_anti").unionByName(replaced).write.parquet(f"{run}/new/_times")
    moved = ["_times"]
    if fs.exists(spark, f"{root}/_plane_stats"):  # those of replaced scenes are taken again when next asked for
        spark.read.parquet(f"{root}/_plane_stats").join(scenes, _SCENE, "left_anti").write.parquet(f"{run}/new/_plane_stats")
        moved.append("_plane_stats")
    paths = folders.select(F.format_string("tile=%s/year=%d/band_group=%s", *_FOLDER).alias("folder"))
    swap.replace_folders(spark, root, run, paths.union(spark.createDataFrame([(m,) for m in moved], "folder string")))
    return changes
