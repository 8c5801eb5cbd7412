"""The chunked image cube: planning, writing, appending, reading and rechunking.

Layout on storage (Parquet, zstd):

- ``<root>/tile=<t>/year=<y>/band_group=<g>/cy=<i>/cx=<j>/part-*.parquet``: planes,
  one row per (sensing_time, band) of that chunk, sorted by time then band.
- ``<root>/_times``: the cube's time axis, one row per (tile, year, band_group,
  sensing_time) with the stored product, ``time_idx`` and ``ct``. A time is
  stored only once its row is here, which is written after all its planes.
- ``<root>/_georef``: CRS, transform and image size once per tile, year and group.

The folders starting with ``_`` are invisible to a scan of the root, so the
planes read as one partitioned table.

Rules. A product's band group is stored only when all bands of the group are
present. Within a tile, group and sensing second the lowest product name wins
in a batch; data already stored always wins. ``time_idx`` is the append
position on the time axis of (tile, year, group); ``ct = time_idx div time_chunk``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scenecube import fs
from scenecube.functions import arrays
from scenecube.operators import swap
from scenecube.operators.common import bounded_broadcast
from scenecube.sources import rasters as R
from scenecube.sources.images import PLANE_FILES, planes_of_files, unpack_planes

PARTITION_COLS = ["tile", "year", "band_group", "cy", "cx"]

PLANE_SCHEMA = T.StructType([
    T.StructField("sensing_time", T.TimestampType()),
    T.StructField("band", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("band_idx", T.IntegerType()),
    T.StructField("time_idx", T.IntegerType()),
    T.StructField("ct", T.IntegerType()),
    T.StructField("row0", T.IntegerType()),
    T.StructField("col0", T.IntegerType()),
    T.StructField("h", T.IntegerType()),
    T.StructField("w", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())),
    T.StructField("tile", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("band_group", T.StringType()),
    T.StructField("cy", T.IntegerType()),
    T.StructField("cx", T.IntegerType()),
])

CUBE_COLUMNS = ["tile", "year", "band_group", "sensing_time", "band", "cy", "cx", "product",
                "band_idx", "time_idx", "ct", "row0", "col0", "h", "w", "pixels"]


# ---------------------------------------------------------------------------
# Planning (metadata only: no pixel is read)
# ---------------------------------------------------------------------------

def group_completeness(images: DataFrame, layout: DataFrame) -> DataFrame:
    """One row per (product, band_group) with the bands present and whether all are.

    ``images`` is :func:`scenecube.sources.rasters.image_catalog` output.
    """
    sizes = F.broadcast(layout.groupBy("band_group").agg(F.count("*").alias("group_size")))
    per = (images.groupBy("product", "band_group", "tile", "sensing_time", "year")
           .agg(F.countDistinct("band").alias("n_bands"), F.min("modified").alias("arrived")))
    return (per.join(sizes, "band_group")
            .withColumn("complete", F.col("n_bands") == F.col("group_size")))


def product_arrival(rasters: DataFrame) -> DataFrame:
    """Arrival time of each product: the earliest ``modified`` of its rasters."""
    return rasters.groupBy("product").agg(F.min("modified").alias("arrived"))


def pick_winners(groups: DataFrame, order: str = "name") -> DataFrame:
    """Among complete groups sharing (tile, band_group, sensing_time), the one to store.

    ``order="name"`` keeps the lowest product name (batch conversion);
    ``order="arrival"`` keeps the group that arrived first, then the lowest name
    (streaming ingest).
    """
    keys = ["product"] if order == "name" else ["arrived", "product"]
    w = Window.partitionBy("tile", "band_group", "sensing_time").orderBy(*keys)
    return (groups.filter("complete AND tile IS NOT NULL AND sensing_time IS NOT NULL")
            .withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank"))


def assign_time_index(winners: DataFrame, layout: DataFrame, stored_times: DataFrame | None = None) -> DataFrame:
    """Adds ``time_idx`` and ``ct`` to new times, continuing each stored time axis.

    New times of a (tile, year, band_group) get indices from the stored count
    upward, in sensing_time order. Returns only the new times.
    """
    chunk = F.broadcast(layout.groupBy("band_group").agg(F.first("time_chunk").alias("time_chunk")))
    w = Window.partitionBy("tile", "year", "band_group").orderBy("sensing_time")
    new = winners
    if stored_times is not None:
        counts = stored_times.groupBy("tile", "year", "band_group").agg(F.count("*").alias("_base"))
        new = new.join(stored_times.select("tile", "band_group", "sensing_time"),
                       ["tile", "band_group", "sensing_time"], "left_anti")
        new = new.join(counts, ["tile", "year", "band_group"], "left")
    else:
        new = new.withColumn("_base", F.lit(0).cast("bigint"))
    new = new.withColumn("time_idx", (F.coalesce("_base", F.lit(0)) + F.row_number().over(w) - 1).cast("int"))
    return (new.join(chunk, "band_group")
            .withColumn("ct", (F.col("time_idx") / F.col("time_chunk")).cast("int"))
            .select("tile", "year", "band_group", "sensing_time", "product", "time_idx", "ct"))


def georef_table(images: DataFrame) -> DataFrame:
    """CRS, transform and image size per (tile, year, band_group)."""
    first = F.min(F.struct("crs", "gt", "height", "width"))
    return (images.filter("tile IS NOT NULL AND year IS NOT NULL")
            .groupBy("tile", "year", "band_group").agg(first.alias("_g"))
            .select("tile", "year", "band_group", "_g.crs",
                    F.col("_g.gt.ulx").alias("ulx"), F.col("_g.gt.xres").alias("xres"),
                    F.col("_g.gt.uly").alias("uly"), F.col("_g.gt.yres").alias("yres"),
                    F.col("_g.height").alias("height"), F.col("_g.width").alias("width")))


# ---------------------------------------------------------------------------
# Planes of a plan (this is where pixels are read)
# ---------------------------------------------------------------------------

def planes_for_plan(rasters: DataFrame, layout: DataFrame, plan: DataFrame) -> DataFrame:
    """Cut the images of the planned (product, band_group) pairs into cube planes.

    The plan is metadata (one row per stored time), joined to the images by a
    broadcast when its size allows, so image rows are not shuffled for it. The
    one shuffle moves packed planes to their chunk partition. Repeated raster rows are
    dropped before cutting when rows come straight from files (by file
    position), else inside the chunk partitioning, with no further exchange.
    """
    lay = F.broadcast(layout.select("band", "band_group", "band_idx", "y_chunk", "x_chunk"))
    unique = R.has_row_identity(rasters)
    source = R.unique_images(rasters) if unique else rasters
    imgs = source.select("product", "band", "height", "width", "pixels").join(lay, "band")
    imgs = imgs.join(bounded_broadcast(plan), ["product", "band_group"])
    planes = R.cut_planes(imgs, packed=True).repartition(write_tasks(rasters.sparkSession), *PARTITION_COLS)
    if not unique:
        # Repeats are dropped inside the chunk partitioning, with no further exchange.
        planes = planes.dropDuplicates(PARTITION_COLS + ["product", "band"])
    return unpack_planes(planes.select(*CUBE_COLUMNS))


def planes_of_band_files(files: DataFrame, layout: DataFrame, plan: DataFrame, reader) -> DataFrame:
    """Like :func:`planes_for_plan`, cut from image files (``path, product, band``) strip by strip."""
    lay = F.broadcast(layout.select("band", "band_group", "band_idx", "y_chunk", "x_chunk"))
    todo = (files.select("path", "product", "band").join(lay, "band")
            .join(bounded_broadcast(plan), ["product", "band_group"]))
    tasks = write_tasks(files.sparkSession)
    planes = planes_of_files(todo.repartition(tasks, "path"), reader, packed=True).repartition(tasks, *PARTITION_COLS)
    return unpack_planes(planes.select(*CUBE_COLUMNS))


def write_tasks(spark: SparkSession) -> int:
    """Tasks for a partitioned write: a few per core.

    The count is explicit so adaptive execution does not merge the shuffle
    into a handful of tasks that would each write hundreds of chunk folders
    one after another; each folder still gets a single file.
    """
    return max(spark.sparkContext.defaultParallelism * 4,
               int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


# Planes per file. A chunk folder holds every time of a year; capping rows per
# file keeps files near a few hundred MiB for full-size chunks (1 MiB planes)
# and splits them along time, as time chunks do.
PLANES_PER_FILE = 256


def write_planes(planes: DataFrame, root: str, mode: str = "append") -> None:
    """Partitioned write of planes, sorted by time and band within each chunk."""
    (planes.sortWithinPartitions(*PARTITION_COLS, "time_idx", "band_idx")
     .write.mode(mode).options(**PLANE_FILES).option("maxRecordsPerFile", PLANES_PER_FILE).partitionBy(*PARTITION_COLS).parquet(root))


# Pixels per task and file of a compacted cube, 1 GiB before compression.
COMPACTED_PIXELS = 1 << 28


def _file_of(cells: DataFrame, sizes: DataFrame, cy: str, cx: str) -> DataFrame:
    """Adds the part ``_part`` of its time chunk in which each spatial chunk of ``cells`` is stored.

    ``sizes`` has the ``h`` and ``w`` of all planes. A time chunk has one part, or several of about ``COMPACTED_PIXELS``.
    """
    chunk = ["tile", "year", "band_group", "ct"]
    parts = sizes.groupBy(*chunk).agg(F.ceil(F.sum(F.col("h").cast("bigint") * F.col("w")) / COMPACTED_PIXELS).alias("_parts"))
    return (cells.join(bounded_broadcast(parts), chunk, "left")
            .withColumn("_part", F.pmod(F.xxhash64(cy, cx), F.col("_parts"))).drop("_parts"))


def write_compacted(planes: DataFrame, root: str, gathered: bool = False) -> None:
    """Writes planes with one file per tile, year, band group and time chunk, or several if it is large.

    Spatial chunks are sorted within the file instead of having folders of their own, so
    that a reader of one chunk still skips the row groups of the others. A time chunk above
    ``COMPACTED_PIXELS`` is dealt out by spatial chunk, so tasks stay alike for images of any size.
    ``gathered`` planes, as from :func:`rechunk`, are in the task of their file already and are not moved again.
    """
    folders = ["tile", "year", "band_group"]
    if not gathered:
        planes = _file_of(planes, planes, "cy", "cx").repartition(*folders, "ct", "_part").drop("_part")
    (planes.sortWithinPartitions(*folders, "ct", "cy", "cx", "time_idx", "band_idx")
     .write.mode("errorifexists").options(**PLANE_FILES).partitionBy(*folders).parquet(root))


def read_times(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root}/_times"
    if not fs.exists(spark, path):
        return None
    return spark.read.parquet(path)


def read_georef(spark: SparkSession, root: str) -> DataFrame:
    """CRS, transform and image size, one row per (tile, year, band_group)."""
    g = spark.read.parquet(f"{root}/_georef")
    first = F.min(F.struct("crs", "ulx", "xres", "uly", "yres", "height", "width"))
    return g.groupBy("tile", "year", "band_group").agg(first.alias("_g")).select("tile", "year", "band_group", "_g.*")


def cube_write(spark: SparkSession, rasters: DataFrame, layout: DataFrame, root: str,
               order: str = "name", planes_of=None) -> DataFrame:
    """Build a new cube at ``root`` from all images and return its time axis.

    The plan (which product fills each time, and its index) is decided on
    metadata and saved first; then pixels are read once, cut and written.
    ``planes_of`` gives the planes of a plan where ``rasters`` has no pixels.
    """
    images = R.image_catalog(rasters, layout)
    groups = group_completeness(images, layout)
    plan = assign_time_index(pick_winners(groups, order), layout)
    plan_path = f"{root}/_plan_{_stamp()}"
    plan.write.mode("errorifexists").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    # Appended: a rerun after a stop adds rows equal to those already there.
    georef_table(images).write.mode("append").parquet(f"{root}/_georef")
    write_planes(planes_of(plan) if planes_of else planes_for_plan(rasters, layout, plan), root, mode="append")
    plan.write.mode("append").parquet(f"{root}/_times")
    return read_times(spark, root)


def cube_append(spark: SparkSession, rasters: DataFrame, layout: DataFrame, root: str,
                order: str = "name", planes_of=None) -> DataFrame:
    """Append a batch of images to the cube at ``root``, adding only unseen times.

    Skips are decided on metadata before any image is read. Stored data always
    wins. A rerun after a stop finishes the work: planes already written for a
    time whose ``_times`` row is missing are not written twice, and keep their
    index. A rerun after success changes nothing.
    """
    swap.finish_replacing(spark, root)
    stored = read_times(spark, root)
    images = R.image_catalog(rasters, layout)
    georef_new = georef_table(images)
    if stored is None and not fs.exists(spark, f"{root}/_georef"):
        return cube_write(spark, rasters, layout, root, order=order, planes_of=planes_of)
    groups = group_completeness(images, layout)
    winners = pick_winners(groups, order)
    if stored is None:  # a first write stopped before its time axis existed: all its planes are resumed
        stored = assign_time_index(winners, layout).limit(0)
    touched = [(r.tile, r.year) for r in winners.select("tile", "year").distinct().collect()]
    # Times with planes on storage but no time-axis row: an interrupted append.
    half = _orphan_times(spark, root, stored, touched)
    plan_new = assign_time_index(winners.join(half.select("tile", "band_group", "sensing_time"),
                                              ["tile", "band_group", "sensing_time"], "left_anti"),
                                 layout, stored.unionByName(half.select(*stored.columns)))
    resumed = half.join(winners.select("tile", "band_group", "sensing_time", "product"),
                        ["tile", "band_group", "sensing_time", "product"])
    plan = plan_new.unionByName(resumed.select(*plan_new.columns))
    plan_path = f"{root}/_plan_{_stamp()}"
    plan.write.mode("errorifexists").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    if plan.limit(1).count() == 0:
        return stored
    planes = planes_of(plan) if planes_of else planes_for_plan(rasters, layout, plan)
    time = ["tile", "band_group", "sensing_time"]
    if resumed.limit(1).count():
        # Only times that a stopped run left half written can have planes already. Their folders may
        # not be on the time axis yet, so all are opened.
        key = [*time, "band", "cy", "cx"]
        written = read_cube(spark, root, tile_years=touched, all_folders=True, columns=key)
        planes = planes.join(written.join(bounded_broadcast(resumed.select(*time)), time, "left_semi"), key, "left_anti")
    old_geo = read_georef(spark, root)
    georef_new.join(old_geo.select("tile", "year", "band_group"), ["tile", "year", "band_group"], "left_anti") \
        .write.mode("append").parquet(f"{root}/_georef")
    write_planes(planes, root, mode="append")
    plan.join(stored.select("tile", "band_group", "sensing_time"), ["tile", "band_group", "sensing_time"],
              "left_anti").write.mode("append").parquet(f"{root}/_times")
    return read_times(spark, root)


def _orphan_times(spark: SparkSession, root: str, stored: DataFrame, tile_years) -> DataFrame:
    keys = read_cube(spark, root, tile_years=tile_years, all_folders=True,
                     columns=["tile", "year", "band_group", "sensing_time", "product", "time_idx", "ct"])
    return (keys.distinct()
            .join(stored.select("tile", "band_group", "sensing_time"), ["tile", "band_group", "sensing_time"],
                  "left_anti"))


def _stamp() -> str:
    import uuid
    return uuid.uuid4().hex[:10]


# ---------------------------------------------------------------------------
# Reading
# ---------------------------------------------------------------------------

def read_cube(spark: SparkSession, root: str, tile_years=None, columns=None,
              all_folders: bool = False) -> DataFrame:
    """Planes of the cube at ``root``.

    ``tile_years`` limits the listing to those ``tile=/year=`` folders, so a
    query over a few tile-years never lists the whole cube. Filters on
    ``band_group``, ``cy`` and ``cx`` prune folders further. By default only
    tile-years on the time axis are opened; ``all_folders`` also opens folders
    of an interrupted first append.
    """
    reader = spark.read.schema(PLANE_SCHEMA).option("basePath", root)
    if tile_years is None:
        df = reader.parquet(root)
    else:
        wanted = sorted({(t, int(y)) for t, y in tile_years if t is not None and y is not None})
        if all_folders:
            paths = [f"{root}/tile={t}/year={y}" for t, y in wanted
                     if fs.exists(spark, f"{root}/tile={t}/year={y}")]
        else:
            times = read_times(spark, root)
            present = ({(r.tile, r.year) for r in times.select("tile", "year").distinct().collect()}
                       if times is not None else set())
            paths = [f"{root}/tile={t}/year={y}" for t, y in wanted if (t, y) in present]
        if not paths:
            return spark.createDataFrame([], PLANE_SCHEMA).select(*(columns or CUBE_COLUMNS))
        df = reader.parquet(*paths)
    return df.select(*(columns or CUBE_COLUMNS))


def cube_scan(spark: SparkSession, root: str, tile: str, year: int, band_group: str) -> DataFrame:
    """Planes of one tile, year and band group; only those folders are read."""
    df = read_cube(spark, root, tile_years=[(tile, int(year))])
    return (df.filter((F.col("tile") == tile) & (F.col("year") == int(year)) & (F.col("band_group") == band_group))
            .select("sensing_time", "band", "cy", "cx", "time_idx", "row0", "col0", "h", "w", "pixels"))


# ---------------------------------------------------------------------------
# Rechunking
# ---------------------------------------------------------------------------

def rechunk(cube: DataFrame, georef: DataFrame, y_chunk: int, x_chunk: int, time_chunks: dict) -> DataFrame:
    """Recut stored images into ``y_chunk`` by ``x_chunk`` planes; ``ct`` by new time chunks.

    Each new plane is a crop of the old planes it overlaps, stitched after one
    shuffle. It brings together all planes of a file of :func:`write_compacted`, so that writing
    them needs no other. Values are moved, never changed.
    """
    tc = F.create_map(*[x for g, t in sorted(time_chunks.items()) for x in (F.lit(g), F.lit(int(t)))])
    cube = cube.withColumn("ct", (F.col("time_idx") / tc[F.col("band_group")]).cast("int"))
    geo = bounded_broadcast(georef.select("tile", "year", "band_group", "height", "width"))
    src = cube.join(geo, ["tile", "year", "band_group"])
    # New chunk rows and columns overlapped by each old plane.
    src = src.withColumn("_ny", F.explode(F.sequence(F.floor(F.col("row0") / y_chunk).cast("int"),
                                                      F.floor((F.col("row0") + F.col("h") - 1) / y_chunk).cast("int"))))
    src = src.withColumn("_nx", F.explode(F.sequence(F.floor(F.col("col0") / x_chunk).cast("int"),
                                                      F.floor((F.col("col0") + F.col("w") - 1) / x_chunk).cast("int"))))
    src = (src.withColumn("n_row0", F.col("_ny") * y_chunk).withColumn("n_col0", F.col("_nx") * x_chunk)
           .withColumn("n_h", F.least(F.col("height"), F.col("n_row0") + y_chunk) - F.col("n_row0"))
           .withColumn("n_w", F.least(F.col("width"), F.col("n_col0") + x_chunk) - F.col("n_col0"))
           .withColumn("i_r1", F.greatest("row0", "n_row0"))
           .withColumn("i_r2", F.least(F.col("row0") + F.col("h"), F.col("n_row0") + F.col("n_h")))
           .withColumn("i_c1", F.greatest("col0", "n_col0"))
           .withColumn("i_c2", F.least(F.col("col0") + F.col("w"), F.col("n_col0") + F.col("n_w"))))
    src = src.withColumn("piece", F.struct(
        (F.col("i_r1") - F.col("n_row0")).alias("r0"), (F.col("i_c1") - F.col("n_col0")).alias("c0"),
        (F.col("i_r2") - F.col("i_r1")).alias("h"), (F.col("i_c2") - F.col("i_c1")).alias("w"),
        arrays.crop("pixels", "w", "i_r1 - row0", "i_r2 - row0", "i_c1 - col0", "i_c2 - col0").alias("pixels")))
    file = ["tile", "year", "band_group", "ct", "_part"]
    pieces = _file_of(src, cube, "_ny", "_nx").select(
        *file, "sensing_time", "band", "_ny", "_nx", "time_idx", "n_row0", "n_col0", "n_h", "n_w", "product", "band_idx", "piece")
    out = (pieces.repartition(*file).groupBy(*file, "sensing_time", "band", "_ny", "_nx")
           .agg(F.first("time_idx").alias("time_idx"), F.first("n_row0").alias("row0"),
                F.first("n_col0").alias("col0"), F.first("n_h").alias("h"), F.first("n_w").alias("w"),
                F.first("product").alias("product"), F.first("band_idx").alias("band_idx"),
                F.collect_list("piece").alias("_pieces")))
    out = out.withColumn("pixels", arrays.stitch("_pieces", "h", "w"))
    return out.withColumnRenamed("_ny", "cy").withColumnRenamed("_nx", "cx").drop("_pieces", "_part")


# ---------------------------------------------------------------------------
# Batch planning against a stored cube
# ---------------------------------------------------------------------------

def split_by_arrival(rasters: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Rasters of products that arrived before ``cutoff`` and of the rest.

    A product arrives at the earliest ``modified`` of its rasters. The split is
    a semi-join with the (metadata-sized) product list.
    """
    arrival = product_arrival(rasters)
    cut = F.lit(cutoff).cast("timestamp")
    before = arrival.filter(F.col("arrived") < cut).select("product")
    after = arrival.filter(F.col("arrived") >= cut).select("product")
    return (rasters.join(bounded_broadcast(before), "product", "left_semi"),
            rasters.join(bounded_broadcast(after), "product", "left_semi"))


def ingest_plan(rasters: DataFrame, layout: DataFrame, cutoff) -> DataFrame:
    """Label each batch product and band group ``create``, ``skip`` or ``append``.

    The cube holds what ``cube_write`` stores from products that arrived before
    ``cutoff``; the batch is the rest. ``skip`` when the cube holds the (tile,
    group, second) or a batch product with a lower name has it; else ``create``
    when the cube holds nothing for the (tile, year, group), else ``append``.
    Decided on metadata only.
    """
    arrival = product_arrival(rasters)
    images = R.image_catalog(rasters, layout).join(arrival, "product")
    cut = F.lit(cutoff).cast("timestamp")
    base = images.filter(F.col("arrived") < cut).drop("arrived")
    batch = images.filter(F.col("arrived") >= cut).filter("tile IS NOT NULL AND sensing_time IS NOT NULL")
    held = pick_winners(group_completeness(base, layout)).select("tile", "year", "band_group", "sensing_time")
    held_times = held.select("tile", "band_group", "sensing_time").withColumn("_held", F.lit(True))
    held_groups = held.select("tile", "year", "band_group").distinct().withColumn("_has", F.lit(True))
    b = batch.select("product", "band_group", "tile", "year", "sensing_time").distinct()
    w = Window.partitionBy("tile", "band_group", "sensing_time")
    b = b.withColumn("_first", F.min("product").over(w))
    b = b.join(held_times, ["tile", "band_group", "sensing_time"], "left") \
        .join(held_groups, ["tile", "year", "band_group"], "left")
    action = (F.when(F.col("_held") | (F.col("product") > F.col("_first")), "skip")
              .when(F.col("_has").isNull(), "create").otherwise("append"))
    return b.select("product", "band_group", "tile", "year", "sensing_time",
                    F.coalesce(action, F.lit("create")).alias("action"))
