"""Storage inventories: listings, footprints, mirroring plans and file-size reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIB = 1048576.0
N_BINS = 50


def object_listing(objects: DataFrame, roots) -> DataFrame:
    """Every file under ``roots``, once; repeats keep the latest ``modified``, then the largest size.

    Empty files and names starting with ``_`` or ``.`` are kept.
    """
    o = objects.filter(F.col("root").isin(list(roots)))
    g = o.groupBy("root", "key").agg(F.max(F.struct("modified", "size")).alias("_m"))
    return g.select("root", "key", F.col("_m.size").alias("size"), F.col("_m.modified").alias("modified"))


def files_of(objects: DataFrame, roots=None) -> DataFrame:
    """Distinct (root, key) files, a key listed with different sizes taking its largest."""
    o = objects if roots is None else objects.filter(F.col("root").isin(list(roots)))
    return o.groupBy("root", "key").agg(F.max("size").alias("size"))


def storage_footprint(objects: DataFrame) -> DataFrame:
    """File count, bytes, GiB and empty files per storage root."""
    f = files_of(objects)
    return f.groupBy("root").agg(
        F.count("*").alias("files"), F.sum("size").cast("bigint").alias("bytes"),
        (F.sum("size") / float(1 << 30)).alias("gib"),
        F.sum(F.when(F.col("size") == 0, 1).otherwise(0)).cast("bigint").alias("empty_files"))


def storage_sync(objects: DataFrame, src: str, dst: str) -> DataFrame:
    """Source files that the target lacks (``new``) or holds with another size (``changed``).

    Files only in the target are left alone; nothing is deleted.
    """
    f = files_of(objects, [src, dst])
    s = f.filter(F.col("root") == src).select("key", "size")
    d = f.filter(F.col("root") == dst).select("key", F.col("size").alias("dst_size"))
    j = s.join(d, "key", "left")
    j = j.withColumn("action", F.when(F.col("dst_size").isNull(), "new")
                     .when(F.col("dst_size") != F.col("size"), "changed"))
    return j.filter("action IS NOT NULL").select("key", "size", "dst_size", "action")


def layout_footprint(listings: DataFrame) -> DataFrame:
    """Files, bytes and file sizes per stored layout, from listings (``layout, key, size``).

    Every file counts, bookkeeping files included, as a copy or a quota would
    see them; ``data_files`` counts the Parquet and zip files alone.
    """
    data = F.col("key").endswith(".parquet") | F.col("key").endswith(".zip")
    return listings.groupBy("layout").agg(
        F.count("*").alias("files"), F.sum(data.cast("int")).cast("bigint").alias("data_files"),
        F.sum("size").cast("bigint").alias("bytes"), (F.sum("size") / float(1 << 30)).alias("gib"),
        (F.avg("size") / MIB).alias("mean_mib"), (F.max("size") / MIB).alias("max_mib"))


def resolution_files(objects: DataFrame, root: str, groups: list[dict]) -> DataFrame:
    """Files of ``root`` with the resolution label (``10m``...) of each group name in their key.

    Every file whose key contains a group's name counts for that resolution,
    metadata files included.
    """
    f = files_of(objects, [root])
    labels = F.array(*[F.struct(F.lit(g["band_group"]).alias("g"), F.lit(f"{g['resolution']}m").alias("r"))
                       for g in groups])
    f = f.withColumn("_l", F.explode(F.filter(labels, lambda x: F.col("key").contains(x["g"]))))
    return f.select("root", "key", "size", F.col("_l.r").alias("resolution"), (F.col("size") / MIB).alias("mib"))


def _bin_expr(lo, hi):
    width = F.lit(hi) - F.lit(lo)
    raw = F.floor((F.col("mib") - F.lit(lo)) * N_BINS / width)
    return F.when(F.lit(hi) == F.lit(lo), F.lit(N_BINS // 2)).otherwise(F.least(F.lit(N_BINS - 1), raw)).cast("int")


def _edges(lo: float, hi: float):
    if hi == lo:
        lo, hi = lo - 0.5, hi + 0.5
    step = (hi - lo) / N_BINS
    return lo, step


def file_size_histogram(objects: DataFrame, root: str, groups: list[dict]) -> DataFrame:
    """Files per resolution in 50 equal bins over the pooled minimum and maximum size.

    The two bounds are computed first (two numbers reach the driver), then each
    file gets its bin with a column expression and the counts are a plain
    grouped count. All bins of every resolution are listed, zero counts included.
    """
    f = resolution_files(objects, root, groups)
    b = f.agg(F.min("mib").alias("lo"), F.max("mib").alias("hi")).collect()[0]
    spark = objects.sparkSession
    labels = [f"{g['resolution']}m" for g in groups]
    grid = spark.createDataFrame([(r, i) for r in labels for i in range(N_BINS)], "resolution string, bin int")
    if b.lo is None:
        counts = spark.createDataFrame([], "resolution string, bin int, files bigint")
        lo, step = 0.0, 0.0
    else:
        lo, hi = float(b.lo), float(b.hi)
        counts = f.withColumn("bin", _bin_expr(lo, hi)).groupBy("resolution", "bin").agg(F.count("*").alias("files"))
        lo, step = _edges(lo, hi)
    out = grid.join(counts, ["resolution", "bin"], "left").fillna(0, ["files"])
    out = out.withColumn("bin_lo", F.lit(lo) + F.col("bin") * F.lit(step)) \
        .withColumn("bin_hi", F.lit(lo) + (F.col("bin") + 1) * F.lit(step))
    if b.lo is None:
        out = out.withColumn("bin_lo", F.lit(None).cast("double")).withColumn("bin_hi", F.lit(None).cast("double"))
    return out.select("resolution", "bin", "bin_lo", "bin_hi", F.col("files").cast("bigint").alias("files"))


def file_size_mean(objects: DataFrame, root: str, groups: list[dict]) -> DataFrame:
    """Mean file size in MiB per resolution."""
    f = resolution_files(objects, root, groups)
    return f.groupBy("resolution").agg(F.count("*").alias("files"), F.avg("mib").alias("mean_mib"))


def file_size_report(objects: DataFrame, roots, groups: list[dict]) -> DataFrame:
    """Per root and resolution: file count, mean size, pooled bounds and the 50 bin counts.

    Bounds are pooled per root by an aggregate (one row per requested root,
    broadcast back), so all roots are handled in one job and no root's files
    gather in one task.
    """
    parts = None
    for root in roots:
        f = resolution_files(objects, root, groups)
        parts = f if parts is None else parts.unionByName(f)
    bounds = parts.groupBy("root").agg(F.min("mib").alias("lo_mib"), F.max("mib").alias("hi_mib"))
    per = parts.join(F.broadcast(bounds), "root")  # one row per requested root
    width = F.col("hi_mib") - F.col("lo_mib")
    bin_ = F.when(width == 0, F.lit(N_BINS // 2)).otherwise(
        F.least(F.lit(N_BINS - 1), F.floor((F.col("mib") - F.col("lo_mib")) * N_BINS / width))).cast("int")
    per = per.withColumn("bin", bin_)
    counts = per.groupBy("root", "resolution", "bin").agg(F.count("*").alias("n"))
    stats = per.groupBy("root", "resolution").agg(
        F.count("*").alias("files"), F.avg("mib").alias("mean_mib"),
        F.first("lo_mib").alias("lo_mib"), F.first("hi_mib").alias("hi_mib"))
    hist = counts.groupBy("root", "resolution").agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_m"))
    out = stats.join(hist, ["root", "resolution"])
    out = out.withColumn("counts", F.transform(F.sequence(F.lit(0), F.lit(N_BINS - 1)),
                                               lambda i: F.coalesce(F.col("_m")[i], F.lit(0)).cast("bigint")))
    return out.select("root", "resolution", "files", "mean_mib", "lo_mib", "hi_mib", "counts")


def histogram_svg(report_rows, title: str = "File sizes") -> str:
    """An SVG bar chart of report rows (root, resolution, lo_mib, hi_mib, counts)."""
    rows = list(report_rows)
    width, height, pad = 720, 180, 30
    colors = ["#4C78A8", "#F58518", "#54A24B", "#E45756", "#72B7B2", "#B279A2"]
    panels = sorted({r["root"] for r in rows})
    svg = [f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="{(height + pad) * max(1, len(panels))}">',
           f"<title>{title}</title>"]
    for p, root in enumerate(panels):
        top = p * (height + pad)
        mine = [r for r in rows if r["root"] == root]
        peak = max([max(r["counts"]) for r in mine if r["counts"]] + [1])
        svg.append(f'<text x="4" y="{top + 14}" font-size="12">{root}</text>')
        bar_w = (width - 2 * pad) / (N_BINS * max(1, len(mine)))
        for k, r in enumerate(sorted(mine, key=lambda x: x["resolution"])):
            for i, c in enumerate(r["counts"]):
                h = (height - pad) * c / peak
                x = pad + (i * len(mine) + k) * bar_w
                svg.append(f'<rect x="{x:.1f}" y="{top + height - h:.1f}" width="{bar_w:.1f}" '
                           f'height="{h:.1f}" fill="{colors[k % len(colors)]}"/>')
            svg.append(f'<text x="{width - 120}" y="{top + 28 + 14 * k}" font-size="11" '
                       f'fill="{colors[k % len(colors)]}">{r["resolution"]}</text>')
    svg.append("</svg>")
    return "\n".join(svg)
