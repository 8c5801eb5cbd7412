"""Materialised stores built from a folder of input tables.

The cube and the scene store are built once per input fingerprint under the
session's shared work root and then reused, as a data team keeps its cube on
storage and runs many patch queries against it. A store is built in a fresh
folder and moved into place only when complete, so a stopped build is never
mistaken for a finished one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from scenecube import fs, session
from scenecube.sources import tables


# Changes whenever the stored layout changes, so stores of older code are not reused.
LAYOUT_VERSION = "3"


def build_once(spark: SparkSession, final: str, build) -> str:
    """Runs ``build(folder)`` unless ``final`` is complete, and moves its folder there; returns ``final``."""
    if fs.exists(spark, f"{final}/_COMPLETE"):
        return final
    base, key = final.rsplit("/", 1)
    staging = f"{base}/.building-{key}-{uuid.uuid4().hex[:8]}"
    build(staging)
    fs.write_text(spark, f"{staging}/_COMPLETE", key)
    if not fs.rename(spark, staging, final) and not fs.exists(spark, f"{final}/_COMPLETE"):
        raise RuntimeError(f"could not publish {final}")
    return final


def _materialise(spark: SparkSession, kind: str, folder: str, inputs, build) -> str:
    key = f"{tables.fingerprint(spark, folder, inputs)}-v{LAYOUT_VERSION}"
    return build_once(spark, f"{session.stable_dir(spark, kind)}/{key}", build)


def ensure_cube(spark: SparkSession, folder: str, with_arrivals: bool = False) -> str:
    """Root of the cube built from ``band_rasters`` (and ``raster_arrivals``) and ``band_layout`` of ``folder``."""
    from scenecube.operators import cube as C
    images = ["band_rasters", "raster_arrivals"] if with_arrivals else ["band_rasters"]

    def build(root):
        rasters = tables.load_rasters(spark, folder)
        for name in images[1:]:
            rasters = rasters.unionByName(tables.load(spark, folder, name))
        C.cube_write(spark, rasters, tables.load(spark, folder, "band_layout"), root)

    return _materialise(spark, "cube", folder, [*images, "band_layout"], build)


def ensure_scene_store(spark: SparkSession, folder: str) -> str:
    """Root of the per-scene store built from rasters, product metadata and layout."""
    from scenecube.operators import scene_store as S

    def build(root):
        rasters = tables.load_rasters(spark, folder)
        layout = tables.load(spark, folder, "band_layout")
        xml = tables.load(spark, folder, "product_xml")
        S.scene_store_write(spark, rasters, xml, layout, root, overviews=False)

    return _materialise(spark, "scene_store", folder, ["band_rasters", "band_layout", "product_xml"], build)


def ensure_cube_archives(spark: SparkSession, folder: str) -> str:
    """Folder of zip archives packing the cube of ``folder``, one per tile and year."""
    from scenecube.operators import series
    cube_root = ensure_cube(spark, folder)

    def build(root):
        series.pack_cube(spark, cube_root, root).count()
        series.write_archive_index(spark, root)

    return _materialise(spark, "cube_archives", folder, ["band_rasters", "band_layout"], build)
