"""Planes take few bytes on their way to a store and in it, and keep every pixel."""

from __future__ import annotations

import glob

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scenecube.operators import cube as C
from scenecube.sources import images as I


def _images(spark):
    """Four smooth images of 64 by 64 pixels with values of any sign and size."""
    pixels = F.expr("transform(sequence(0, 4095), x -> int(x div 64 + x % 64 + id * 700000000 - 1000000000))")
    return spark.range(4).select("id", F.lit(64).alias("height"), F.lit(64).alias("width"), F.lit(40).alias("y_chunk"),
                                 F.lit(40).alias("x_chunk"), pixels.alias("pixels"))


def test_packed_planes_are_small_and_give_the_same_pixels(spark):
    images = _images(spark)
    packed = I.cut_planes(images, packed=True)
    assert packed.agg(F.sum(F.length("pixels"))).first()[0] < 4 * 64 * 64 * 4 / 2
    rows = lambda planes: sorted(map(tuple, planes.select("id", "cy", "cx", "h", "w", "pixels").collect()))
    assert rows(I.unpack_planes(packed.repartition(3))) == rows(I.cut_planes(images))


def test_large_batches_are_unpacked_in_parts(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(I, "BATCH_PIXELS", 10)
    arrays = [np.arange(n, dtype=np.int32) - 3 for n in (4, 4, 4, 25, 1)]
    batch = pa.record_batch({"id": pa.array(range(5)), "pixels": I.packed_lists(arrays)})
    parts = list(I._unpack([batch]))
    assert len(parts) > 2
    assert [v for p in parts for v in p.column("id").to_pylist()] == list(range(5))
    assert [v for p in parts for v in p.column("pixels").to_pylist()] == [a.tolist() for a in arrays]


def test_pixels_are_stored_by_their_differences(spark, tmp_path):
    bands = _images(spark).select(F.lit("p").alias("product"), F.concat(F.lit("B0"), "id").alias("band"), "height", "width", "pixels")
    layout = spark.range(4).selectExpr("concat('B0', id) AS band", "'G' AS band_group", "int(id) AS band_idx", "40 AS y_chunk", "40 AS x_chunk")
    plan = spark.sql("SELECT '35VLH' AS tile, 2024 AS year, 'G' AS band_group, timestamp_seconds(0) AS sensing_time, 'p' AS product, "
                     "0 AS time_idx, 0 AS ct")
    planes = C.planes_for_plan(bands, layout, plan)
    C.write_planes(planes, str(tmp_path / "cube"))
    files = [pq.ParquetFile(f).metadata for f in glob.glob(str(tmp_path / "cube/**/*.parquet"), recursive=True)]
    columns = [m.row_group(0).column(k) for m in files for k in range(m.num_columns)]
    pixels = [c for c in columns if c.path_in_schema.startswith("pixels")]
    assert pixels and all(c.encodings == ("DELTA_BINARY_PACKED",) and c.compression == "ZSTD" for c in pixels)
    total = lambda df: df.agg(F.sum(F.expr("aggregate(pixels, 0L, (a, x) -> a + x)"))).first()[0]
    assert total(C.read_cube(spark, str(tmp_path / "cube"))) == total(bands)
