"""Product folders found in storage listings, and the band files inside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenecube.functions import names as N


def scene_catalog(objects: DataFrame, root: str) -> DataFrame:
    """One row per product folder under ``root`` with fields parsed from its name and path."""
    keys = objects.filter(F.col("root") == root).select("key")
    folders = (keys.select(N.product_folder("key").alias("folder"),
                           N.folder_part("key", 2).alias("_y"), N.folder_part("key", 3).alias("_m"),
                           N.folder_part("key", 4).alias("_d"), N.folder_part("key", 5).alias("product"))
               .filter("folder IS NOT NULL").distinct())
    return folders.select(
        "product",
        F.concat(F.lit(root + "/"), F.col("folder")).alias("path"),
        N.product_platform("product").alias("platform"),
        N.product_tile("product").alias("tile"),
        N.product_sensing_time("product").alias("sensing_time"),
        F.col("_y").cast("int").alias("year"), F.col("_m").cast("int").alias("month"),
        F.col("_d").cast("int").alias("day"),
        F.col("folder"))


def scene_counts(catalog: DataFrame) -> DataFrame:
    """Product folders per tile and year (unparsable tiles form a null group)."""
    return catalog.groupBy("tile", "year").agg(F.count("*").alias("n_products"))


def scene_item_index(catalog: DataFrame) -> DataFrame:
    """0-based position of each product in its day folder, and its per-scene key.

    Positions count all tiles of the day, in binary name order, before any
    orbit filter. The key reads
    ``<zone>/<lat>/<square>/<year>/<month>/S2<platform>_<tile>_<yyyyMMdd>_<index>_L1C``
    with the month unpadded in the folder part only.
    """
    w = Window.partitionBy("year", "month", "day").orderBy("product")
    out = catalog.withColumn("item_index", (F.row_number().over(w) - 1).cast("int"))
    return out.withColumn("scene_key", scene_key("tile", "platform", "year", "month", "day", "item_index"))


def scene_key(tile, platform, year, month, day, item_index):
    """``<zone>/<lat>/<square>/<year>/<month>/S2<platform>_<tile>_<yyyyMMdd>_<index>_L1C``; null if a part is."""
    t = F.col(tile)
    date = F.format_string("%04d%02d%02d", F.col(year), F.col(month), F.col(day))
    name = F.concat(F.lit("S2"), F.col(platform), F.lit("_"), t, F.lit("_"), date, F.lit("_"),
                    F.col(item_index).cast("string"), F.lit("_L1C"))
    key = F.concat_ws("/", N.tile_zone(t), N.tile_lat_band(t), N.tile_square(t),
                      F.col(year).cast("string"), F.col(month).cast("string"), name)
    parts = [F.col(c).isNotNull() for c in (tile, platform, year, month, day, item_index)]
    cond = parts[0]
    for c in parts[1:]:
        cond = cond & c
    return F.when(cond, key)


def scenes_chronological(catalog: DataFrame) -> DataFrame:
    """Product folders per tile in time order (then name); undated ones last."""
    w = Window.partitionBy("tile").orderBy(F.col("sensing_time").asc_nulls_last(), F.col("product"))
    return catalog.select("tile", "product", "sensing_time", F.row_number().over(w).cast("int").alias("seq"))


def band_file_resolve(objects: DataFrame, layout: DataFrame, root: str, bands: list[str],
                      extension: str = ".jp2") -> DataFrame:
    """For each product folder and layout band, the band's image in the first granule.

    The first granule is the smallest folder name under ``<product>/GRANULE/``
    holding any file. A file matches a band when its name ends with the band
    name and ``extension``. Missing bands give a null path.
    """
    cat = scene_catalog(objects, root).select("product", "folder")
    keys = objects.filter(F.col("root") == root).select("key").distinct()
    keys = keys.withColumn("folder", N.product_folder("key")).filter("folder IS NOT NULL")
    rest = F.expr("substring(key, length(folder) + 2)")
    keys = keys.withColumn("_rest", rest)
    gran = F.regexp_extract("_rest", r"^GRANULE/([^/]+)/.+", 1)
    keys = keys.withColumn("granule", F.nullif(gran, F.lit("")))
    first = keys.filter("granule IS NOT NULL").groupBy("folder").agg(F.min("granule").alias("granule"))
    img = keys.join(first, ["folder", "granule"])
    img = img.withColumn("_name", F.regexp_extract("_rest", r"^GRANULE/[^/]+/IMG_DATA/([^/]+)$", 1))
    img = img.filter(F.col("_name").endswith(extension))
    stem = F.expr(f"substring(_name, 1, length(_name) - {len(extension)})")
    lengths = sorted({len(b) for b in bands})
    img = img.withColumn("_len", F.explode(F.array(*[F.lit(n) for n in lengths])))
    img = img.withColumn("band", F.expr("substring(" + "substring(_name, 1, length(_name) - "
                                        f"{len(extension)}), -_len, _len)"))
    img = img.filter(F.length(stem) >= F.col("_len"))
    files = img.groupBy("folder", "band").agg(F.min("key").alias("key"))
    lay = F.broadcast(layout.select("band", "band_group", "band_idx"))
    want = cat.withColumn("band", F.explode(F.array(*[F.lit(b) for b in bands]))).join(lay, "band")
    out = want.join(files, ["folder", "band"], "left")
    return out.select("product", "band", "band_group", "band_idx",
                      F.when(F.col("key").isNotNull(), F.concat(F.lit(root + "/"), F.col("key"))).alias("path"))


def missing_band_report(rasters: DataFrame, layout: DataFrame, bands: list[str], strict: bool = False) -> DataFrame:
    """Products of the raster table lacking one or more layout bands, one row per gap."""
    present = rasters.select("product", "band").distinct()
    products = rasters.select("product").distinct()
    lay = F.broadcast(layout.select("band", "band_group"))
    want = products.withColumn("band", F.explode(F.array(*[F.lit(b) for b in bands]))).join(lay, "band")
    out = want.join(present, ["product", "band"], "left_anti").select(
        "product", "band", N.product_tile("product").alias("tile"), "band_group")
    if strict and out.limit(1).count() > 0:
        raise ValueError("products lack band images; see missing_band_report")
    return out


def duplicate_products(rasters: DataFrame) -> DataFrame:
    """Products sharing a tile and sensing second, and which one the cube keeps."""
    p = rasters.select("product").distinct().select(
        "product", N.product_tile("product").alias("tile"), N.product_sensing_time("product").alias("sensing_time"))
    p = p.filter("tile IS NOT NULL AND sensing_time IS NOT NULL")
    w = Window.partitionBy("tile", "sensing_time")
    out = (p.withColumn("n_copies", F.count("*").over(w))
           .withColumn("kept", F.col("product") == F.min("product").over(w)))
    return out.filter("n_copies > 1").select("product", "tile", "sensing_time", "n_copies", "kept")
