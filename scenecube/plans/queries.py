"""One entry function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. The
functions run the library's jobs over the whole tables with the default
parameters documented on each; stores they need (the cube, the per-scene
store) are built once per input under the session's shared work root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube import session
from scenecube.operators import composites as CO
from scenecube.operators import cube as C
from scenecube.operators import publish as PU
from scenecube.operators import reprocess as RP
from scenecube.operators import runs as RU
from scenecube.operators import scene_metadata as SM
from scenecube.operators import scenes as S
from scenecube.operators import search as SE
from scenecube.operators import storage as ST
from scenecube.operators.common import band_groups
from scenecube.plans import jobs, stores
from scenecube.sources import metadata as M
from scenecube.sources import rasters as R
from scenecube.sources import tables

# Storage roots named in the listings: the source bucket, the product mirror,
# the per-scene stacks and the cube chunk files.
SOURCE_ROOT = "s3://l1c-products"
SAFE_ROOT = "/scratch/s2/safe"
COG_ROOT = "/scratch/s2/cog"
ZARR_ROOT = "/scratch/s2/zarr"
ALL_ROOTS = [SOURCE_ROOT, SAFE_ROOT, COG_ROOT, ZARR_ROOT]

# Defaults of parameterised queries.
HOT_TILE = "35VLH"
DEFAULT_YEAR = 2024
DEFAULT_GROUP = "B02_B03_B04_B08"
SEARCH_START = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
SEARCH_END = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
YEAR_START, YEAR_END = 2019, 2025
APPEND_CUTOFF = "2022-01-01 00:00:00"
TILE_SIDE = 109800
PATCH_SIZE = 5100


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return tables.load(spark, d, name)


def _layout(spark, d):
    return _t(spark, d, "band_layout")


def _bands(spark, d) -> list[str]:
    return [b for g in band_groups(_layout(spark, d)) for b in g["bands"]]


# ----------------------------------------------------------------- archives


# ------------------------------------------------------------------ storage

def object_listing(spark, d):
    """Every file of all four storage roots, once."""
    return ST.object_listing(_t(spark, d, "storage_objects"), ALL_ROOTS)


def storage_footprint(spark, d):
    """File count, bytes and empty files per storage root, each file once."""
    return ST.storage_footprint(_t(spark, d, "storage_objects"))


def file_size_histogram(spark, d):
    """50-bin size histogram per resolution of the per-scene stacks."""
    return ST.file_size_histogram(_t(spark, d, "storage_objects"), COG_ROOT, band_groups(_layout(spark, d)))


def file_size_mean(spark, d):
    """Mean file size in MiB per resolution of the per-scene stacks."""
    return ST.file_size_mean(_t(spark, d, "storage_objects"), COG_ROOT, band_groups(_layout(spark, d)))


def file_size_report(spark, d):
    """Report over the stack and cube layouts, saved with an SVG chart."""
    out = session.work_dir(spark, "file_size_report")
    return jobs.file_size_report(spark, _t(spark, d, "storage_objects"), [COG_ROOT, ZARR_ROOT],
                                 band_groups(_layout(spark, d)), out)


# ------------------------------------------------------------------ catalog

def _catalog(spark, d, root=SAFE_ROOT):
    return S.scene_catalog(_t(spark, d, "storage_objects"), root)


def scene_catalog(spark, d):
    """Product folders of the product mirror with tile, platform, sensing time and folder date."""
    return _catalog(spark, d).drop("folder")


def scene_counts(spark, d):
    """Product folders per tile and year of the product mirror, skipped ones included."""
    return S.scene_counts(_catalog(spark, d))


def scene_item_index(spark, d):
    """Position of each product in its day folder and the per-scene key built from it."""
    return S.scene_item_index(_catalog(spark, d)).select("product", "year", "month", "day", "item_index",
                                                         "scene_key")


def scenes_chronological(spark, d):
    """Product folders per tile in time order with their position."""
    return S.scenes_chronological(_catalog(spark, d))


def band_file_resolve(spark, d):
    """The image file of each layout band in each product's first granule, or null."""
    return S.band_file_resolve(_t(spark, d, "storage_objects"), _layout(spark, d), SAFE_ROOT, _bands(spark, d))


def missing_band_report(spark, d):
    """Products lacking one or more layout bands, one row per missing band."""
    return S.missing_band_report(_t(spark, d, "band_rasters"), _layout(spark, d), _bands(spark, d))


def duplicate_products(spark, d):
    """Products sharing a tile and sensing second, and which one the cube keeps."""
    return S.duplicate_products(_t(spark, d, "band_rasters"))


# ----------------------------------------------------------------- metadata

def product_metadata_scan(spark, d):
    """Orbit direction, spectral band count and baseline of each product document."""
    return M.product_metadata_scan(_t(spark, d, "product_xml"))


def tile_extent(spark, d):
    """Upper-left corner and extent of each tile from its tile documents."""
    return M.tile_extent(_t(spark, d, "product_xml"), TILE_SIDE)


# ------------------------------------------------------------------- search

def stac_items_scan(spark, d):
    """Saved catalog items with parsed time, href, bucket and product prefix."""
    return SE.stac_items_scan(_t(spark, d, "catalog_items")).select(
        "item_id", "collection", "tile", "level", "datetime", "href", "bucket", "prefix", "window_start")


def stac_search(spark, d):
    """Level-1C items of the hot tile over the whole sensing span."""
    return SE.stac_search(_t(spark, d, "catalog_items"), HOT_TILE, SEARCH_START, SEARCH_END)


def daily_windows(spark, d):
    """Intake calendar: items of every catalogued tile and UTC day, days without any included."""
    return SE.daily_windows(_t(spark, d, "catalog_items"))


def windowed_search(spark, d):
    """Daily windows of every catalogued tile over 2019 to 2024."""
    return SE.windowed_search(_t(spark, d, "catalog_items"), None, YEAR_START, YEAR_END).select(
        "tile", "window_start", "item_id", "datetime")


def search_limit(spark, d, k: int = 1000):
    """At most ``k`` items per tile-day window, as a catalog page would return."""
    return SE.search_limit(_t(spark, d, "catalog_items"), None, YEAR_START, YEAR_END, k)


def product_manifest(spark, d, tile: str = HOT_TILE, dest: str = SAFE_ROOT):
    """Objects of the hot tile's Level-1C items over the sensing span, bound for the product mirror."""
    return SE.product_manifest(_t(spark, d, "catalog_items"), _t(spark, d, "storage_objects"), tile,
                               SEARCH_START, SEARCH_END, dest)


# --------------------------------------------------------------------- runs

def run_log_scan(spark, d):
    """One row per measurement of each run's latest log snapshot."""
    return RU.run_log_scan(_t(spark, d, "run_logs"))


def warmup_filter(spark, d):
    """Measurements without warm-up repeats."""
    return RU.warmup_filter(run_log_scan(spark, d)).select("run_id", "storage", "format", "repeat", "duration")


def run_stats(spark, d):
    """Total, mean, spread and error of load durations per run, storage and format."""
    return RU.run_stats(run_log_scan(spark, d))


def running_stats(spark, d):
    """The run statistics as they stood after each repeat."""
    return RU.running_stats(run_log_scan(spark, d))


def run_report(spark, d):
    """Nested report per run, also written as one JSON document per run."""
    rep = RU.run_report(_t(spark, d, "run_logs"))
    path = f"{session.work_dir(spark, 'run_report')}/runs"
    RU.write_run_documents(rep, path)
    return rep


def run_log_latest(spark, d):
    """Snapshot count per run and the size of its latest snapshot."""
    return RU.run_log_latest(_t(spark, d, "run_logs"))


def throughput_estimate(spark, d):
    """Patch series per three-day period per storage and format from mean load times."""
    return RU.throughput_estimate(run_log_scan(spark, d))


# --------------------------------------------------------------------- cube

def band_raster_ingest(spark, d):
    """Every layout band image cut into chunk planes with position and georeference."""
    return R.band_raster_ingest(_t(spark, d, "band_rasters"), _layout(spark, d))


def band_stack(spark, d):
    """Planes of each band group stacked per product and chunk in band order."""
    return R.band_stack(band_raster_ingest(spark, d), _layout(spark, d))


def cube_write(spark, d):
    """Build a fresh cube from all band images and read it back."""
    root = session.work_dir(spark, "cube")
    C.cube_write(spark, _t(spark, d, "band_rasters"), _layout(spark, d), root)
    return C.read_cube(spark, root)


def cube_time_index(spark, d):
    """The stored cube's time axis: winning product, index and time chunk per time."""
    root = stores.ensure_cube(spark, d)
    return C.read_times(spark, root).select("tile", "year", "band_group", "sensing_time", "product",
                                            "time_idx", "ct")


def cube_scene_metadata(spark, d):
    """Start time, orbit, baseline, cloud cover and no-data pixels of each stored scene, kept with the cube."""
    return SM.store_scene_metadata(spark, _t(spark, d, "product_xml"), stores.ensure_cube(spark, d))


def cube_band_statistics(spark, d):
    """Range, mean, spread and percentiles of every band over all stored images, late arrivals included."""
    return CO.band_statistics(C.read_cube(spark, stores.ensure_cube(spark, d, with_arrivals=True)))


def cube_composite(spark, d):
    """The median of each pixel over every calendar quarter, late arrivals included."""
    return CO.quarterly_medians(C.read_cube(spark, stores.ensure_cube(spark, d, with_arrivals=True)))


def cube_reprocess(spark, d):
    """A cube of the lowest product names, then brought up to date with the newest version of each scene."""
    rasters, layout = _t(spark, d, "band_rasters").unionByName(_t(spark, d, "raster_arrivals")), _layout(spark, d)
    root = session.work_dir(spark, "cube_reprocess")
    C.cube_write(spark, rasters, layout, root)
    key = ["tile", "band_group", "sensing_time"]
    changes = RP.cube_reprocess(spark, rasters, layout, root).select(*key, "previous_product")
    return C.read_cube(spark, root).join(changes, key, "left").select(
        "tile", "year", "band_group", "sensing_time", "band", "cy", "cx", "product",
        F.coalesce("previous_product", "product").alias("previous_product"), "time_idx", "h", "w", "pixels")


def cube_archive_publish(spark, d):
    """The cube as zip archives of plain pixel chunks; returns the index of the chunks."""
    planes = C.read_cube(spark, stores.ensure_cube(spark, d))
    return PU.publish_archives(spark, planes, session.work_dir(spark, "published")).select(
        "archive", "member", "n_times", "size", "crc32", "data_offset")


def cube_scan(spark, d, tile: str = HOT_TILE, year: int = DEFAULT_YEAR, band_group: str = DEFAULT_GROUP):
    """Planes of one tile, year and group (default: the hot tile, 2024, 10 m bands)."""
    return C.cube_scan(spark, stores.ensure_cube(spark, d), tile, year, band_group)


def ingest_plan(spark, d, cutoff: str = APPEND_CUTOFF):
    """Create, skip or append for each group of products arriving from ``cutoff`` on."""
    return C.ingest_plan(_t(spark, d, "band_rasters"), _layout(spark, d), cutoff)


def cube_append(spark, d, cutoff: str = APPEND_CUTOFF):
    """Cube of products arrived before ``cutoff``, then the later batch appended."""
    rasters, layout = _t(spark, d, "band_rasters"), _layout(spark, d)
    early, late = C.split_by_arrival(rasters, cutoff)
    root = session.work_dir(spark, "cube_append")
    C.cube_write(spark, early, layout, root)
    C.cube_append(spark, late, layout, root)
    return C.read_cube(spark, root).select("tile", "year", "band_group", "sensing_time", "band", "cy", "cx",
                                           "product", "time_idx", "ct", "h", "w", "pixels")


def rechunk(spark, d, y_chunk: int = 24, x_chunk: int = 24, time_factor: int = 2):
    """The cube recut into 24 px planes and twice the time chunks, written compacted."""
    root = stores.ensure_cube(spark, d)
    layout = _layout(spark, d)
    tc = {g["band_group"]: g["time_chunk"] * time_factor for g in band_groups(layout)}
    out = C.rechunk(C.read_cube(spark, root), C.read_georef(spark, root), y_chunk, x_chunk, tc)
    dest = f"{session.work_dir(spark, 'rechunk')}/cube"
    C.write_compacted(out, dest, gathered=True)
    back = C.read_cube(spark, dest)
    return back.select("tile", "sensing_time", "band", "cy", "cx", "band_group", "time_idx", "ct", "row0", "col0",
                       "h", "w", "pixels")


def safe_to_cube_ingest(spark, d):
    """Whole conversion of the product mirror into a new cube."""
    root = session.work_dir(spark, "safe_to_cube")
    cube, _counts, _missing = jobs.safe_to_cube_ingest(spark, _t(spark, d, "storage_objects"),
                                                       _t(spark, d, "band_rasters"), _layout(spark, d),
                                                       SAFE_ROOT, root)
    return cube.select("tile", "year", "band_group", "sensing_time", "band", "cy", "cx", "product", "time_idx",
                       "h", "w", "pixels")


# ------------------------------------------------------------------ patches


# -------------------------------------------------------------- scene store


def safe_to_scene_store(spark, d):
    """Whole conversion to per-scene stacks into a new store."""
    root = session.work_dir(spark, "scene_store")
    return jobs.safe_to_scene_store(spark, _t(spark, d, "band_rasters"), _t(spark, d, "product_xml"),
                                    _layout(spark, d), root)


def layout_footprint(spark, d):
    """Files and bytes of each layout built from the tables: cube, per-scene stacks and cube archives.

    The stores are built (or reused) and their folders listed in parallel, so
    the layouts can be compared on file count and size for the same scenes.
    """
    from scenecube.sources import listing
    roots = {"cube": stores.ensure_cube(spark, d), "scene_store": stores.ensure_scene_store(spark, d),
             "archives": stores.ensure_cube_archives(spark, d)}
    parts = None
    for name, root in roots.items():
        part = listing.list_objects(spark, [root]).select(F.lit(name).alias("layout"), "key", "size")
        parts = part if parts is None else parts.unionByName(part)
    return ST.layout_footprint(parts)
