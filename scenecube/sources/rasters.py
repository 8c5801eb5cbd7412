"""Band images: their metadata and their cut into planes.

A plane is one band of one spatial chunk at one time, the unit of pixel data.
Plane ``(cy, cx)`` of a band with chunk sides ``(y_chunk, x_chunk)`` holds rows
``[cy*y_chunk, min(height, (cy+1)*y_chunk))`` and the same for columns, so
planes at the right and bottom edges are smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenecube.functions import geo, names
from scenecube.sources.images import NpyBand, cut_planes, int_lists

RASTER_SCHEMA = ("path string, product string, band string, crs string, transform string, height int, "
                 "width int, pixels array<int>, modified timestamp")

IMAGE_META = ["path", "product", "band", "crs", "transform", "height", "width", "modified"]


def with_name_fields(df: DataFrame, product: str = "product") -> DataFrame:
    """Adds tile, sensing_time (UTC, whole seconds) and year parsed from the name."""
    return (df.withColumn("tile", names.product_tile(product))
            .withColumn("sensing_time", names.product_sensing_time(product))
            .withColumn("year", F.year(names.in_utc("sensing_time"))))


def has_row_identity(rasters: DataFrame) -> bool:
    """Whether the rows come straight from files, with a file and row position each."""
    from pyspark.errors import AnalysisException
    try:
        rasters.metadataColumn("_metadata")
        return True
    except AnalysisException:
        return False


def unique_images(rasters: DataFrame) -> DataFrame:
    """One row per (product, band), choosing among repeated rows without moving pixels.

    Repeated rows of an image are exact copies. When the rows come straight
    from files, each has a stable identity (file and row position); the
    copies to drop are found from the metadata columns alone and removed with
    an anti-join against that small set, so image rows are never shuffled.
    Otherwise the rows are deduplicated by key, which shuffles them.
    """
    from scenecube.operators.common import bounded_broadcast, stored_once
    if not has_row_identity(rasters):
        return rasters.dropDuplicates(["product", "band"])
    meta = rasters.metadataColumn("_metadata")
    ident = rasters.withColumn("_f", meta.getField("file_path")).withColumn("_i", meta.getField("row_index"))
    meta = ident.select("product", "band", F.struct("_f", "_i").alias("_id"))
    # Combinable aggregates only: an image with very many copies is not gathered in one task.
    repeated = (meta.groupBy("product", "band").agg(F.count("*").alias("_n"), F.min("_id").alias("_keep"))
                .filter("_n > 1"))
    copies = (meta.join(repeated, ["product", "band"]).filter(F.col("_id") != F.col("_keep"))
              .select("_id._f", "_id._i"))
    return ident.join(bounded_broadcast(stored_once(copies, "image-copies")), ["_f", "_i"], "left_anti").drop("_f", "_i")


def image_catalog(rasters: DataFrame, layout: DataFrame) -> DataFrame:
    """One row per (product, band) image of a layout band, without pixels.

    Only metadata columns are read, so the scan skips the pixel column. Images
    of bands outside the layout (such as ``TCI``) are dropped; repeated rows of
    an image count once.
    """
    meta = rasters.select(*IMAGE_META).dropDuplicates(["product", "band"])
    lay = F.broadcast(layout.select("band", "band_group", "band_idx", "resolution",
                                    "time_chunk", "y_chunk", "x_chunk"))
    out = meta.join(lay, "band")
    out = with_name_fields(out)
    return out.withColumn("gt", geo.parse_transform("transform"))


def band_raster_ingest(rasters: DataFrame, layout: DataFrame) -> DataFrame:
    """Every decoded band image cut into planes with position, georeference and pixels."""
    lay = F.broadcast(layout.select("band", "band_group", "band_idx", "y_chunk", "x_chunk"))
    imgs = (unique_images(rasters).select("product", "band", "crs", "transform", "height", "width", "pixels")
            .join(lay, "band"))
    imgs = with_name_fields(imgs).withColumn("gt", geo.parse_transform("transform"))
    planes = cut_planes(imgs)
    return planes.select(
        "product", "band", "cy", "cx", "tile", "sensing_time", "band_group", "band_idx",
        "row0", "col0", "h", "w", "crs",
        F.col("gt.ulx").alias("ulx"), F.col("gt.xres").alias("xres"),
        F.col("gt.uly").alias("uly"), F.col("gt.yres").alias("yres"), "pixels")


def band_stack(planes: DataFrame, layout: DataFrame) -> DataFrame:
    """Stack the planes of each band group per product and chunk, in declared band order.

    Bands are ordered by ``band_idx``, never by name (``B8A`` precedes ``B11``).
    A group holds at most a handful of bands, so each output row gathers a
    small, bounded set of planes.
    """
    sizes = F.broadcast(layout.groupBy("band_group").agg(F.count("*").alias("_size")))
    g = planes.groupBy("product", "band_group", "cy", "cx").agg(
        F.first("h").alias("h"), F.first("w").alias("w"),
        F.sort_array(F.collect_list(F.struct("band_idx", "band", "pixels"))).alias("_b"))
    g = g.join(sizes, "band_group")
    return g.select("product", "band_group", "cy", "cx",
                    F.transform("_b", lambda x: x["band"]).alias("bands"),
                    F.size("_b").cast("int").alias("n_bands"), "h", "w",
                    F.flatten(F.transform("_b", lambda x: x["pixels"])).alias("pixels"),
                    (F.size("_b") == F.col("_size")).alias("complete"))


def decode_band_files(files: DataFrame, reader=NpyBand, partitions: int | None = None) -> DataFrame:
    """Decode band image files (``path, product, band``) into raster rows.

    ``reader`` opens a file, like :class:`~scenecube.sources.images.NpyBand`. Each file is
    decoded once, by one task, and rows with a null path (missing bands) are skipped. The
    output has the columns of the ``band_rasters`` table, with a local file's modification
    time as ``modified``. Whole images become rows here; ``images.planes_of_files`` cuts files of any size.
    """
    def run(batches):
        import datetime as dt
        import os

        import pyarrow as pa

        for b in batches:
            for path, product, band in zip(*(b.column(c).to_pylist() for c in ("path", "product", "band"))):
                with reader(path) as image:
                    pixels = image.rows(0, image.height).astype("int32").ravel()
                mtime = dt.datetime.fromtimestamp(os.path.getmtime(path), dt.timezone.utc) if "://" not in path else None
                yield pa.record_batch({
                    "path": [path], "product": [product], "band": [band], "crs": [image.crs],
                    "transform": [image.transform], "height": pa.array([image.height], pa.int32()),
                    "width": pa.array([image.width], pa.int32()), "pixels": int_lists([pixels]),
                    "modified": pa.array([mtime], pa.timestamp("us", tz="UTC"))})

    todo = files.filter(F.col("path").isNotNull()).select("path", "product", "band").dropDuplicates(["path"])
    todo = todo.repartition(partitions, "path") if partitions else todo.repartition("path")
    return todo.mapInArrow(run, RASTER_SCHEMA)
