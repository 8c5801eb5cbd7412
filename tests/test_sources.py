"""Sources over real files: parallel listings, band decoding and benchmark log documents."""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import functions as F

from scenecube.operators import cube as C
from scenecube.sources import listing
from scenecube.sources import rasters as R


def test_listing_keeps_empty_and_hidden_files(spark, tmp_path):
    files = {"a/b/c.jp2": b"xyz", "a/_SUCCESS": b"", "a/.zattrs": b"{}", "top.txt": b"12345", "d/e/f/g": b"1"}
    for key, body in files.items():
        p = tmp_path / key
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(body)
    (tmp_path / "empty_dir").mkdir()
    root = str(tmp_path)
    got = listing.list_objects(spark, [root]).collect()
    assert {(r.root, r.key, r.size) for r in got} == {(root, k, len(v)) for k, v in files.items()}
    walked = {os.path.relpath(os.path.join(d, f), root) for d, _, fs in os.walk(root) for f in fs}
    assert {r.key for r in got} == walked


def test_decoded_npy_bands_cut_into_the_planes_numpy_gives(spark, tmp_path):
    layout = spark.createDataFrame([("B01", "G", 0, 60, 4, 3, 3), ("B02", "G", 1, 60, 4, 3, 3)],
                                   "band string, band_group string, band_idx int, resolution int, "
                                   "time_chunk int, y_chunk int, x_chunk int")
    product = "S2A_MSIL1C_20240216T095029_N0510_R079_T35VLH_20240216T120000.SAFE"
    rng = np.random.default_rng(7)
    rows, images = [], {}
    for band in ("B01", "B02"):
        img = rng.integers(0, 65536, size=(7, 5)).astype(np.uint16)
        path = str(tmp_path / f"{band}.npy")
        np.save(path, img)
        with open(path + ".json", "w") as f:
            json.dump({"crs": "EPSG:32635", "transform": [300000.0, 60.0, 0.0, 6800040.0, 0.0, -60.0]}, f)
        rows.append((path, product, band))
        images[band] = img
    rows.append((None, product, "B03"))  # a missing band file
    files = spark.createDataFrame(rows, "path string, product string, band string")
    rasters = R.decode_band_files(files)
    got = {r.band: r for r in rasters.collect()}
    assert set(got) == {"B01", "B02"}
    assert got["B01"].transform.startswith("| 60.00, 0.00, 300000.00|")
    planes = R.band_raster_ingest(rasters, layout).collect()
    assert len(planes) == 2 * 3 * 2
    for p in planes:
        want = images[p.band][p.row0:p.row0 + p.h, p.col0:p.col0 + p.w]
        assert p.pixels == want.astype(int).ravel().tolist()
        assert (p.ulx, p.xres, p.uly, p.yres) == (300000.0, 60.0, 6800040.0, -60.0)
    root = str(tmp_path / "cube")
    C.cube_write(spark, rasters, layout, root)
    assert C.read_cube(spark, root).select(F.sum("h")).first()[0] == 2 * (7 + 7)
