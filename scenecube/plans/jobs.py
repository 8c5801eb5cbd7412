"""Whole jobs: intake, conversions, reports and the load benchmark.

Each job wires sources and operators into one Spark plan (or a few, where a
stored table must be read back) and takes every location as an argument.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube import fs, session
from scenecube.functions import names as N
from scenecube.operators import cube as C
from scenecube.operators import patches as P
from scenecube.operators import scene_store as SS
from scenecube.operators import scenes as S
from scenecube.operators import search, series, storage, transfer
from scenecube.operators.common import band_groups, bounded_broadcast
from scenecube.sources import logs
from scenecube.sources.images import NpyBand, read_headers


# ---------------------------------------------------------------------------
# Intake
# ---------------------------------------------------------------------------

def product_fetch(manifest: DataFrame, source_roots: dict | None = None, retries: int = 3) -> DataFrame:
    """Copy every manifest object (``item_id, root, key, size, dest_path``); one status row each."""
    m = manifest.dropDuplicates(["item_id", "key"]).withColumn(
        "src_path", transfer.source_path("root", "key", source_roots)).withColumnRenamed("size", "expected_size")
    status = transfer.copy_files(m.select("src_path", "dest_path", "expected_size"), retries=retries)
    out = m.join(status.select("dest_path", "bytes", "status"), "dest_path", "left")
    return out.select("item_id", "key", "dest_path", "bytes",
                      F.coalesce("status", F.lit("failed")).alias("status"))


def manifest_for(found: DataFrame, objects: DataFrame, dest: str) -> DataFrame:
    j = search.product_objects(found, objects)
    return j.withColumn("dest_path", F.concat(F.lit(dest.rstrip("/") + "/"), F.col("key")))


def saved(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to the new folder ``path`` and returns what was written, so that its work is done once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scene_intake(items: DataFrame, objects: DataFrame, tiles, start, end, dest: str,
                 source_roots: dict | None = None, retries: int = 3, status_dir: str | None = None) -> DataFrame:
    """Search tiles over ``[start, end)``, list each product's objects and copy them under ``dest``.

    One row per matched item and object with status ``copied``/``failed``; an
    item without objects gives one ``missing`` row. The rows are saved as ``<status_dir>/objects``
    (a new folder below the shared work folder by default).
    """
    search.check_range(start, end)
    found = search.search_tiles(items, tiles, start, end).filter("href IS NOT NULL")
    manifest = manifest_for(found, objects, dest)
    copied = product_fetch(manifest, source_roots, retries).select("item_id", "key", "dest_path", "status")
    rows = manifest.select("item_id", "key", "size").join(copied, ["item_id", "key"])
    missing = found.join(manifest.select("item_id").distinct(), "item_id", "left_anti").select(
        "item_id", F.lit(None).cast("string").alias("key"), F.lit(None).cast("bigint").alias("size"),
        F.lit(None).cast("string").alias("dest_path"), F.lit("missing").alias("status"))
    status_dir = status_dir or session.work_dir(items.sparkSession, "intake")
    return saved(rows.select("item_id", "key", "size", "dest_path", "status").unionByName(missing), f"{status_dir}/objects")


def yearly_intake(items: DataFrame, objects: DataFrame, tiles, year_start: int, year_end: int, dest: str,
                  source_roots: dict | None = None, retries: int = 3, status_dir: str | None = None) -> DataFrame:
    """Intake of whole years: every UTC day of ``[year_start, year_end)``, each product once.

    Days are half-open, so every item meets exactly one day. A failed copy is
    reported in ``status``; other days go on. The rows are saved as ``<status_dir>/objects``, and
    ``<status_dir>/days`` has the number of items, objects and failed copies of each day with items
    and its status: ``complete``, ``failed`` or, where no object was listed, ``missing``.
    """
    found = search.windowed_search(items, tiles, year_start, year_end).filter("href IS NOT NULL")
    manifest = manifest_for(found, objects, dest)
    copied = product_fetch(manifest, source_roots, retries).select("item_id", "key", "status")
    out = manifest.join(copied, ["item_id", "key"]).join(found.select("item_id", "window_start"), "item_id")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("window_start") / 86_400).cast("int")).alias("day")
    status_dir = status_dir or session.work_dir(items.sparkSession, "intake")
    rows = saved(out.select(day, "item_id", "key", "size", "dest_path", "status"), f"{status_dir}/objects")
    failed = F.count_if(F.col("status") != "copied")
    days = (found.select(day, "item_id").join(rows.select("item_id", "key", "status"), "item_id", "left").groupBy("day")
            .agg(F.countDistinct("item_id").alias("items"), F.count("key").alias("objects"), failed.alias("failed")))
    saved(days.withColumn("status", F.when(F.col("failed") > 0, "failed").when(F.col("objects") == 0, "missing")
                          .otherwise("complete")), f"{status_dir}/days")
    return rows


def storage_sync_copy(objects: DataFrame, src: str, dst: str, source_roots: dict | None = None,
                      dest_roots: dict | None = None, retries: int = 3) -> DataFrame:
    """Plan the mirror with :func:`storage.storage_sync` and copy the listed files."""
    plan = storage.storage_sync(objects, src, dst)
    m = plan.select("key", "size", "dst_size", "action",
                    transfer.source_path(F.lit(src), F.col("key"), source_roots).alias("src_path"),
                    transfer.source_path(F.lit(dst), F.col("key"), dest_roots).alias("dest_path"),
                    F.col("size").alias("expected_size"))
    status = transfer.copy_files(m.select("src_path", "dest_path", "expected_size"), retries=retries)
    return m.join(status.select("dest_path", "status"), "dest_path", "left").select(
        "key", "size", "dst_size", "action", "status")


# ---------------------------------------------------------------------------
# Conversions
# ---------------------------------------------------------------------------

def safe_to_cube_ingest(spark: SparkSession, objects: DataFrame, rasters: DataFrame, layout: DataFrame,
                        root: str, cube_root: str):
    """Find product folders under ``root``, plan, decode and create or extend the cube.

    Returns ``(cube, counts, missing)``: the cube's planes, per tile and year the
    products found, skipped and stored, and the missing-band report. The last two are saved in
    ``<cube_root>/_counts/run=<id>`` and ``<cube_root>/_missing/run=<id>``. A rerun
    after a stop finishes the cube; a rerun after success changes nothing.
    """
    cat = S.scene_catalog(objects, root).select("product", "path")
    raster_folder = F.regexp_extract("path", r"^(.*?\.SAFE)/", 1)
    mine = rasters.withColumn("_folder", raster_folder)
    found = cat.select(F.col("path").alias("_folder"), "product")
    products = bounded_broadcast(found.select("_folder").distinct())
    mine = mine.join(products, "_folder", "left_semi").drop("_folder")
    C.cube_append(spark, mine, layout, cube_root)
    bands = [b for g in band_groups(layout) for b in g["bands"]]
    run = uuid.uuid4().hex
    missing = saved(S.missing_band_report(mine, layout, bands), f"{cube_root}/_missing/run={run}")
    times = C.read_times(spark, cube_root)
    stored = times.select("product").distinct().withColumn("_stored", F.lit(1))
    c = S.scene_catalog(objects, root).join(mine.select("product").distinct(), "product", "left_semi")
    counts = (c.join(stored, "product", "left").groupBy("tile", "year")
              .agg(F.count("*").alias("found"), F.count("_stored").alias("stored"))
              .withColumn("skipped", F.col("found") - F.col("stored")))
    counts = saved(counts, f"{cube_root}/_counts/run={run}")
    cube = C.read_cube(spark, cube_root)
    return cube, counts, missing


def cube_from_band_files(spark: SparkSession, objects: DataFrame, layout: DataFrame, root: str, cube_root: str,
                         reader=NpyBand) -> DataFrame:
    """Builds or extends the cube at ``cube_root`` from the image files of the products under ``root``.

    ``objects`` lists the files (``root, key``). Each band is the file in the first granule whose name
    ends with the band; ``reader`` opens it. Only headers are read for the plan, then the files of
    planned products, strip by strip. Products that lack a file are left out of its band group
    and reported in ``<cube_root>/_missing/run=<id>``. A rerun adds nothing. Returns the cube's planes.
    """
    bands = [b for g in band_groups(layout) for b in g["bands"]]
    files = S.band_file_resolve(objects, layout, root, bands, extension=reader.suffix).select("product", "band", "band_group", "path")
    work = session.work_dir(spark, "band-files")
    files.write.parquet(f"{work}/resolved")
    files = spark.read.parquet(f"{work}/resolved")
    (files.filter("path IS NULL").select("product", N.product_tile("product").alias("tile"), "band_group", "band")
     .write.parquet(f"{cube_root}/_missing/run={os.path.basename(work)}"))
    files = files.filter("path IS NOT NULL").select("path", "product", "band").withColumn("modified", F.lit(None).cast("timestamp"))
    read_headers(files.repartition("path"), reader).write.parquet(f"{work}/headers")
    C.cube_append(spark, spark.read.parquet(f"{work}/headers"), layout, cube_root,
                  planes_of=lambda plan: C.planes_of_band_files(files, layout, plan, reader))
    return C.read_cube(spark, cube_root)


def safe_to_scene_store(spark: SparkSession, rasters: DataFrame, xml: DataFrame, layout: DataFrame,
                        root: str) -> DataFrame:
    """Orbit filter, band order, tags, overviews, metadata copy and partitioned write.

    Products that lack a band are reported in ``<root>/missing``.
    """
    bands = [b for g in band_groups(layout) for b in g["bands"]]
    saved(S.missing_band_report(rasters, layout, bands), f"{root}/missing")
    SS.scene_store_write(spark, rasters, xml, layout, root, overviews=True)
    return SS.safe_to_scene_store_rows(rasters, xml, layout)


def patch_series_raw(requests: DataFrame, rasters: DataFrame, georef: DataFrame, layout: DataFrame, report: str) -> DataFrame:
    """The patch series cut from the band images; images that its tiles and years lack are saved to ``report``."""
    bands = [b for g in band_groups(layout) for b in g["bands"]]
    missing = S.missing_band_report(rasters, layout, bands).withColumn(
        "year", F.year(N.in_utc(N.product_sensing_time("product"))))
    saved(missing.join(requests.select("tile", "year").distinct(), ["tile", "year"], "left_semi"), report)
    return series.patch_series_raw(requests.sparkSession, requests, rasters, georef, layout)


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def file_size_report(spark: SparkSession, objects: DataFrame, roots, groups, out_dir: str) -> DataFrame:
    """Histogram and mean per root and resolution, saved as Parquet and as an SVG chart."""
    rep = storage.file_size_report(objects, roots, groups)
    rep.write.mode("errorifexists").parquet(f"{out_dir}/file_size_report")
    saved = spark.read.parquet(f"{out_dir}/file_size_report")
    rows = [r.asDict() for r in saved.collect()]  # one row per root and resolution
    fs.write_text(spark, f"{out_dir}/file_size_histogram.svg", storage.histogram_svg(rows))
    return saved


# ---------------------------------------------------------------------------
# Load benchmark
# ---------------------------------------------------------------------------

LOG_SCHEMA = logs.LOG_SCHEMA


def load_benchmark(spark: SparkSession, requests: DataFrame, loaders: dict, repeats: int = 3,
                   storage_name: str = "temp", run_id: str | None = None, log_path: str | None = None) -> DataFrame:
    """Time each loader on a batch of patch requests: one warm-up, then ``repeats`` timed runs.

    ``loaders`` maps a format name to a function of the requests returning a
    patch series DataFrame. Every run loads and assembles all pixels
    of the series in the tasks; shapes are (times, bands, rows, columns) per band group. The log is
    rewritten after each repeat, like the run logs it is modelled on.
    """
    run_id = run_id or f"{int(time.time() * 1000):016d}"
    results: dict = {storage_name: {}}
    rows = []
    first = requests.select("tile", "year").limit(1).collect()
    tile, year = (first[0].tile, first[0].year) if first else (None, None)
    for fmt, load in loaders.items():
        shapes = _shapes(load(requests))  # the warm-up, whose time is not logged
        durations = []
        for _ in range(repeats):
            t0 = time.perf_counter()
            _load_all(load(requests))
            durations.append(time.perf_counter() - t0)
            results[storage_name][fmt] = (list(durations), shapes)
            snapshot = {s: {f: {"durations": d, "band_group_shapes": sh} for f, (d, sh) in v.items()}
                        for s, v in results.items()}
            written = _now()
            rows.append((run_id, written, tile, year, snapshot))
            if log_path:
                # Rewritten after each repeat, as a run that stops early still leaves its log.
                fs.write_text(spark, f"{log_path}/{run_id}.json", json.dumps(
                    {"run_id": run_id, "written_at": written.isoformat() + "Z", "tile": tile, "year": year,
                     "results": snapshot}))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _load_all(series_df: DataFrame) -> None:
    """Computes every column of every row and keeps none; a count would leave the pixels out."""
    series_df.write.format("noop").mode("overwrite").save()


def _shapes(series_df: DataFrame) -> dict:
    """Times, bands, rows and columns per band group; loads the series whole, pixels included."""
    images = series_df.groupBy("band_group", "sensing_time", "band").agg(
        F.max("h").alias("h"), F.max("w").alias("w"), F.bit_xor(F.xxhash64(*series_df.columns)).alias("_loaded"))
    g = images.groupBy("band_group").agg(
        F.count_distinct("sensing_time").alias("t"), F.count_distinct("band").alias("b"),
        F.max("h").alias("h"), F.max("w").alias("w"), F.bit_xor("_loaded")).collect()
    return {r.band_group: [int(r.t), int(r.b), int(r.h or 0), int(r.w or 0)] for r in g}


def _now():
    import datetime as dt
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def sampled_requests_for(tiles: DataFrame, rasters: DataFrame, n: int, size: int, side: int,
                         seed: int = 42) -> DataFrame:
    """Seeded patches for ``tiles`` (``tile, x1, y1``), asked for every year the tile has images.

    Patch ids combine the tile read as a base-36 number, the year and the draw:
    ``id = (tile36 * 10000 + year) * n + k``, unique for tile ids of up to six
    letters and digits, with no ordering over all tile-years.
    """
    patches = P.sample_patches(tiles, n, seed=seed, size=size, side=side)
    years = rasters.select(N.product_tile("product").alias("tile"),
                           F.year(N.in_utc(N.product_sensing_time("product"))).alias("year")).distinct() \
        .filter("tile IS NOT NULL AND year IS NOT NULL")
    years = years.withColumn("_pair", F.conv(F.upper("tile"), 36, 10).cast("bigint") * 10000 + F.col("year"))
    req = patches.join(years, "tile")
    return req.select((F.col("_pair") * n + F.col("patch_id")).cast("bigint").alias("patch_id"),
                      "tile", "year", "x1", "y1", "x2", "y2")
