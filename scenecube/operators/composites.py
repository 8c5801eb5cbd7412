"""Summaries of a cube's pixels over time: value statistics per band and seasonal composites.

Both take the planes of a cube and leave out no-data pixels (0).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenecube.operators.scene_metadata import NO_DATA

#: Pixels of one plane that are compared over time at once; memory is this times the scenes of a quarter.
STRIP_PIXELS = 1 << 16

_PLACE = ["tile", "quarter", "band", "cy", "cx"]


def band_statistics(planes: DataFrame) -> DataFrame:
    """One row per band over all pixels of ``planes``; a band without valid pixels has null statistics.

    Pixels are first counted by value, at most 65,536 rows a band, so the percentiles are
    exact: with n values in ascending order pXX is the one at position ``ceil(XX * n / 100)``.
    ``std`` is that of the population.
    """
    counts = (planes.select("band", F.explode("pixels").alias("value")).groupBy("band", "value")
              .agg(F.count("*").alias("n")))
    band, empty = Window.partitionBy("band"), F.col("value") == NO_DATA
    valid = F.when(empty, 0).otherwise(F.col("n"))
    counts = (counts.withColumn("valid", valid).withColumn("total", F.sum("valid").over(band))
              .withColumn("upto", F.sum("valid").over(band.orderBy("value")))
              .withColumn("mean", F.try_divide(F.sum(F.col("valid") * F.col("value")).over(band), "total")))
    value = F.when(~empty, F.col("value"))
    percentile = lambda k: F.min(F.when(F.col("upto") >= F.expr(f"({k} * total + 99) div 100"), value)).cast("int").alias(f"p{k:02}")
    return counts.groupBy("band").agg(
        F.sum("valid").alias("valid_pixels"), F.sum(F.when(empty, F.col("n")).otherwise(0)).alias("nodata_pixels"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"), F.first("mean").alias("mean"),
        F.sqrt(F.try_divide(F.sum(F.col("valid") * (F.col("value") - F.col("mean")) ** 2), F.first("total"))).alias("std"),
        percentile(2), percentile(50), percentile(98))


def _median(key: tuple, strips: pa.Table) -> pa.Table:
    """The middle valid value of each pixel of a strip, and how many it has."""
    width = strips.column("full_w")[0].as_py()
    heights = [len(p) // w for p, w in zip(strips.column("pixels"), strips.column("w").to_pylist())]
    stack = np.zeros((len(strips), max(heights), width), np.int32)
    for plane, pixels, h, w in zip(stack, strips.column("pixels"), heights, strips.column("w").to_pylist()):
        plane[:h, :w] = pixels.values.to_numpy().reshape(h, w)
    n = np.count_nonzero(stack, axis=0)
    stack.sort(axis=0)  # no-data pixels come first
    middle = np.take_along_axis(stack, (len(stack) - n + np.maximum(n + 1, 2) // 2 - 1).clip(max=len(stack) - 1)[None], axis=0)[0]
    first = strips.slice(0, 1).select([*_PLACE, "row", "n_scenes", "full_h", "full_w"])
    for name, values in (("pixels", middle), ("n_valid", n)):
        first = first.append_column(name, pa.array([values.ravel().astype(np.int32)], pa.list_(pa.int32())))
    return first


def quarterly_medians(planes: DataFrame) -> DataFrame:
    """One image per tile, UTC calendar quarter, band and chunk with the median of each pixel's valid values.

    Of n values in ascending order the median is the one at position ``(n + 1) div 2``, and 0
    where there is none; ``n_valid`` has n for each pixel. The image is as large as the
    largest plane. Planes are compared in strips of whole rows, so a task never holds all
    images of a place.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sensing_time") / 86_400).cast("int"))
    planes = planes.withColumn("quarter", F.trunc(day, "quarter"))
    sizes = planes.groupBy(*_PLACE).agg(F.count("*").cast("int").alias("n_scenes"), F.max("h").alias("full_h"),
                                        F.max("w").alias("full_w"))
    rows = f"greatest(1, CAST({STRIP_PIXELS} div full_w AS INT))"
    strips = (planes.select(*_PLACE, "h", "w", "pixels").join(sizes, _PLACE)
              .withColumn("row", F.explode(F.expr(f"sequence(0, h - 1, {rows})")))
              .withColumn("pixels", F.expr(f"slice(pixels, row * w + 1, least({rows}, h - row) * w)")))
    medians = strips.groupBy(*_PLACE, "row").applyInArrow(
        _median, "tile string, quarter date, band string, cy int, cx int, row int, n_scenes int, full_h int, full_w int, "
                 "pixels array<int>, n_valid array<int>")
    joined = medians.groupBy(*_PLACE, "n_scenes", F.col("full_h").alias("h"), F.col("full_w").alias("w")).agg(
        F.sort_array(F.collect_list(F.struct("row", "pixels", "n_valid"))).alias("strips"))
    return joined.select(*_PLACE, "n_scenes", "h", "w", F.flatten("strips.pixels").alias("pixels"),
                         F.flatten("strips.n_valid").alias("n_valid"))
