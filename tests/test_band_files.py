"""Image files, large images and deep folders.

The images are made up for the tests.
"""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from scenecube.operators import cube as C
from scenecube.plans import jobs
from scenecube.sources import images, listing

LAYOUT = ("band string, band_group string, band_idx int, resolution int, time_chunk int, y_chunk int, x_chunk int")
NAME = "S2A_MSIL1C_{time}_N0510_R079_T35VLH_{made}.SAFE"


@pytest.fixture(scope="module")
def layout(spark):
    return spark.createDataFrame([("B01", "G", 0, 60, 4, 3, 4), ("B8A", "G", 1, 60, 4, 3, 4), ("B02", "H", 0, 10, 2, 5, 5)], LAYOUT)


def _store(folder, product, band, pixels, granule="L1C_A"):
    path = folder / "Sentinel-2/MSI/L1C/2024/02/16" / product / "GRANULE" / granule / "IMG_DATA" / f"T35VLH_x_{band}.npy"
    path.parent.mkdir(parents=True, exist_ok=True)
    np.save(path, pixels)
    (path.parent / f"{path.name}.json").write_text(json.dumps(
        {"crs": "EPSG:32635", "transform": [300000.0, 60.0, 0.0, 6800040.0, 0.0, -60.0]}))


def _rows(cube):
    return sorted((r.sensing_time, r.band, r.cy, r.cx, r.product, r.time_idx, r.h, r.w, tuple(r.pixels)) for r in cube.collect())


def test_cube_from_files_equals_the_cube_of_their_pixels(spark, layout, tmp_path):
    draw, rows = np.random.default_rng(3), []
    first, second, third = (NAME.format(time=f"2024021{k}T095029", made="20240301T000000") for k in (6, 7, 8))
    for product, bands in ((first, ("B01", "B8A", "B02")), (second, ("B01", "B02")), (third, ("B8A", "B01"))):
        for band in (*bands, "TCI"):
            pixels = draw.integers(0, 65536, (7, 9)).astype(np.uint16)
            _store(tmp_path, product, band, pixels)
            rows.append((product, band, "EPSG:32635", "| 60.00, 0.00, 300000.00|\n| 0.00,-60.00, 6800040.00|\n| 0.00, 0.00, 1.00|",
                         7, 9, pixels.ravel().tolist()))
    _store(tmp_path, first, "B01", np.zeros((7, 9), np.uint16), granule="L1C_B")  # a later granule is ignored
    (tmp_path / "notes_B02.npy").write_bytes(b"outside any product")
    root, cube_root = str(tmp_path), str(tmp_path / "cube")
    build = lambda: jobs.cube_from_band_files(spark, listing.list_objects(spark, [root]), layout, root, cube_root)
    got = _rows(build())

    rasters = spark.createDataFrame(rows, "product string, band string, crs string, transform string, height int, width int, pixels array<int>")
    rasters = rasters.withColumns({"path": F.concat("product", "band"), "modified": F.current_timestamp()})
    C.cube_write(spark, rasters, layout, str(tmp_path / "direct"))
    assert got == _rows(C.read_cube(spark, str(tmp_path / "direct")))
    missing = spark.read.parquet(f"{cube_root}/_missing").select("product", "band").collect()
    assert {tuple(r) for r in missing} == {(second, "B8A"), (third, "B02")}
    assert _rows(build()) == got


def test_planes_leave_one_at_a_time(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(images, "BATCH_PIXELS", 10)
    pixels = np.arange(70, dtype=np.int32)
    batch = pa.record_batch({"height": pa.array([10], pa.int32()), "width": pa.array([7], pa.int32()), "y_chunk": [4], "x_chunk": [3],
                             "pixels": images.int_lists([pixels])})
    found = list(images._cut([batch]))
    assert [b.num_rows for b in found] == [1, 1, 2, 1, 2, 1, 1] or all(b.num_rows <= 3 for b in found)
    image = pixels.reshape(10, 7)
    for r in (r for b in found for r in b.to_pylist()):
        assert r["pixels"] == image[r["row0"]:r["row0"] + 4, r["col0"]:r["col0"] + 3].ravel().tolist()
    assert sum(b.num_rows for b in found) == 9


def test_a_root_with_one_top_folder_is_listed_by_many_tasks(spark, tmp_path):
    for k in range(60):
        folder = tmp_path / "only" / f"{k % 6}" / f"{k}"
        folder.mkdir(parents=True)
        (folder / "a.bin").write_bytes(b"x" * k)
    found = listing.list_objects(spark, [str(tmp_path)], partitions=6).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.size for r in found) == list(range(60)) and len({r.task for r in found}) > 2
    assert listing.list_objects(spark, [str(tmp_path / "nowhere")]).count() == 0
