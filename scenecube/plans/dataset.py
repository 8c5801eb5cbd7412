"""From a catalog search to stores that are ready for use, as one job that can be run again.

Below the dataset's folder:

- ``mirror``: the copied objects, and ``ledger`` with one row for each object that has been copied.
- ``cube``: the image cube, which later runs extend.
- ``stacks/<version>`` and ``archives/<version>``: the per-scene stacks and the packed cube of one set of products.
- ``status/run=<id>``: what each run found and stored.

A run copies only objects that the ledger lacks, so one that follows a failure repeats
just what failed. A run over unchanged products adds nothing but its status table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube import fs
from scenecube.operators import cube as C
from scenecube.operators import scene_store as SS
from scenecube.operators import search, series
from scenecube.operators.common import bounded_broadcast, stored_once
from scenecube.plans import jobs
from scenecube.plans.stores import build_once

LEDGER = "item_id string, key string, size bigint"


def copy_missing(spark: SparkSession, manifest: DataFrame, root: str, source_roots: dict | None = None,
                 retries: int = 3) -> DataFrame:
    """Copies the objects of ``manifest`` that ``<root>/ledger`` lacks and returns the whole ledger.

    An object whose size has changed since its copy is copied again. Failed copies are not
    entered.
    """
    path = f"{root}/ledger"
    if fs.exists(spark, path):
        manifest = manifest.join(spark.read.schema(LEDGER).parquet(path), ["item_id", "key", "size"], "left_anti")
    copied = jobs.product_fetch(manifest, source_roots, retries).filter("status = 'copied'")
    copied.select("item_id", "key", F.col("bytes").alias("size")).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path).distinct()


def _version(df: DataFrame) -> str:
    """A name for the rows of ``df``, whatever their order."""
    n, total, mixed = df.distinct().agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")),
                                        F.bit_xor(F.xxhash64(F.lit(1), *df.columns))).first()
    return f"{n}-{int(total or 0) & (1 << 64) - 1:016x}{(mixed or 0) & (1 << 64) - 1:016x}"


def images_of(rasters: DataFrame, products: DataFrame) -> DataFrame:
    """The images of ``products``, which still know their place in their files.

    Copies of an image are found by that place, so that images need no shuffle for it. A join on a
    shared column name would hide it.
    """
    wanted = bounded_broadcast(products.select(F.col("product").alias("_wanted")))
    return rasters.join(wanted, F.col("product") == F.col("_wanted"), "left_semi")


def dataset_build(spark: SparkSession, items: DataFrame, objects: DataFrame, rasters: DataFrame, xml: DataFrame,
                  layout: DataFrame, tiles, year_start: int, year_end: int, root: str,
                  source_roots: dict | None = None, retries: int = 3) -> DataFrame:
    """Searches ``tiles`` (None: all) over ``[year_start, year_end)``, copies, converts and packs what is found.

    ``rasters`` holds the decoded images of the products. A product is converted once all its
    objects are copied. Returns the saved status table: for each item its objects, their
    bytes, and the band groups in which the cube and the per-scene stacks hold it. An item
    without objects has a row with zeros and empty lists.
    """
    start, end = (dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (year_start, year_end))
    found = search.search_tiles(items, tiles, start, end).filter("tile IS NOT NULL")
    run = f"{root}/status/run={uuid.uuid4().hex}"
    manifest = jobs.saved(jobs.manifest_for(found, objects, f"{root}/mirror"), f"{root}/_manifests/{uuid.uuid4().hex}")
    ledger = copy_missing(spark, manifest, root, source_roots, retries)
    there = manifest.join(ledger.withColumn("_copied", F.lit(1)), ["item_id", "key", "size"], "left")
    counts = there.groupBy("item_id").agg(F.count("*").alias("objects"), F.sum("size").alias("bytes"),
                                          (F.count("*") == F.count("_copied")).alias("whole"))
    counts = stored_once(counts, "copied-items")
    ready = images_of(rasters, counts.filter("whole").select(F.concat("item_id", F.lit(".SAFE")).alias("product")))

    C.cube_append(spark, ready, layout, f"{root}/cube")
    times = C.read_times(spark, f"{root}/cube")
    groups = stored_once(SS.kept_groups(ready, xml, layout).select("product", "band_group").distinct(), "stack-groups")

    def write_stacks(folder: str) -> None:
        groups.write.parquet(f"{folder}/groups")
        SS.scene_store_write(spark, ready, xml, layout, folder)

    def pack(folder: str) -> None:
        series.pack_cube(spark, f"{root}/cube", folder).count()
        series.write_archive_index(spark, folder)

    stacks = build_once(spark, f"{root}/stacks/{_version(groups)}", write_stacks)
    build_once(spark, f"{root}/archives/{_version(times.select('product', 'band_group'))}", pack)

    status = found.select("item_id", F.concat("item_id", F.lit(".SAFE")).alias("product")).join(
        counts.drop("whole"), "item_id", "left")
    for name, stored in (("cube_groups", times), ("stack_groups", spark.read.parquet(f"{stacks}/groups"))):
        held = stored.groupBy("product").agg(F.sort_array(F.collect_set("band_group")).alias(name))
        status = status.join(held, "product", "left").withColumn(name, F.coalesce(name, F.array().cast("array<string>")))
    return jobs.saved(status.select("item_id", F.coalesce("objects", F.lit(0)).alias("objects"),
                                    F.coalesce("bytes", F.lit(0)).alias("bytes"), "cube_groups", "stack_groups"), run)
