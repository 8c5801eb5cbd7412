"""Reprocessed scenes, published archives and the arrival of products, on small inputs made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from scenecube import fs
from scenecube.operators import cube as C
from scenecube.operators import publish, reprocess, swap
from scenecube.streaming import arrivals

LAYOUT = "band string, band_group string, band_idx int, resolution int, time_chunk int, y_chunk int, x_chunk int"
TRANSFORM = "| 60.00, 0.00, 300000.00|\n| 0.00,-60.00, 6700020.00|\n| 0.00, 0.00, 1.00|"


def _name(day, baseline="N0400", made=1):
    return f"S2A_MSIL1C_202402{day:02d}T095029_{baseline}_R079_T35VLH_2024030{made}T000000.SAFE"


def _images(spark, *products):
    """Two 3 x 3 px bands for each product, with values that name the product and the band."""
    rows = [(f"{p}/{band}", p, band, "EPSG:32635", TRANSFORM, 3, 3, [100 * k + 10 * b + i for i in range(9)])
            for k, p in products for b, band in enumerate(("B01", "B02"))]
    return (spark.createDataFrame(rows, "path string, product string, band string, crs string, transform string, height int, "
                                        "width int, pixels array<int>").withColumn("modified", F.timestamp_seconds(F.lit(0))))


@pytest.fixture
def layout(spark):
    return spark.createDataFrame([("B01", "G", 0, 60, 2, 2, 2), ("B02", "G", 1, 60, 2, 2, 2)], LAYOUT)


def _scenes(spark, root):
    rows = C.read_cube(spark, root).where("cy = 0 AND cx = 0").orderBy("time_idx", "band_idx").collect()
    return [(r.product, r.time_idx, r.band, r.pixels[0]) for r in rows]


def test_newest_versions_replace_stored_scenes(spark, layout, tmp_path, monkeypatch):
    root = str(tmp_path / "cube")
    old = [(1, _name(1)), (2, _name(5)), (3, _name(9))]
    C.cube_write(spark, _images(spark, *old), layout, root)
    # A higher baseline, an older one, and a newer product that lacks a band.
    batch = _images(spark, *old, (4, _name(5, "N0500")), (5, _name(1, "N0300", 9))).union(
        _images(spark, (6, _name(9, "N0500"))).where("band = 'B01'"))
    expected = [(p, t, band, 100 * k + 10 * b) for t, (k, p) in enumerate([old[0], (4, _name(5, "N0500")), old[2]])
                for b, band in enumerate(("B01", "B02"))]
    before = _scenes(spark, root)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # stopped before any folder changes places
        patched.setattr(swap, "replace_folders", stop)
        with pytest.raises(KeyboardInterrupt):
            reprocess.cube_reprocess(spark, batch, layout, root)
    assert _scenes(spark, root) == before

    moves, rename = [], fs.rename

    def rename_once(*args):
        moves.append(args)
        return rename(*args) if len(moves) == 1 else stop()

    with monkeypatch.context() as patched:  # stopped between two moves; an append finishes the work
        patched.setattr(fs, "rename", rename_once)
        with pytest.raises(KeyboardInterrupt):
            reprocess.cube_reprocess(spark, batch, layout, root)
    C.cube_append(spark, _images(spark, *old), layout, root)
    assert _scenes(spark, root) == expected
    assert {(r.product, r.time_idx) for r in C.read_times(spark, root).collect()} == {e[:2] for e in expected}
    assert reprocess.cube_reprocess(spark, batch, layout, root).count() == 0
    assert _scenes(spark, root) == expected


def test_published_chunks_are_read_in_place(spark, layout, tmp_path):
    root, dest = str(tmp_path / "cube"), str(tmp_path / "published")
    C.cube_write(spark, _images(spark, *((k, _name(k)) for k in (1, 2, 3))), layout, root)
    planes = C.read_cube(spark, root)
    index = publish.publish_archives(spark, planes, dest).collect()
    assert sorted(r.member for r in index) == [f"35VLH/2024/G/data/{t}.0.{y}.{x}" for t in (0, 1) for y in (0, 1) for x in (0, 1)]
    for r in index:
        with open(f"{dest}/{r.archive}", "rb") as f:
            f.seek(r.data_offset)
            content = f.read(r["size"])
        ct, _, cy, cx = map(int, r.member.rsplit("/", 1)[1].split("."))
        chunk = planes.where(f"ct = {ct} AND cy = {cy} AND cx = {cx}").orderBy("time_idx", "band_idx").collect()
        assert np.frombuffer(content, "<u2").tolist() == [v for p in chunk for v in p.pixels]
        assert (r.n_times, r.crc32) == (len(chunk) // 2, zlib.crc32(content))
    assert sorted(publish.publish_archives(spark, planes, dest).collect()) == sorted(index)
    assert fs.list_names(spark, dest) == ["35VLH_2024.zip"]


def test_products_are_ready_when_every_object_arrived(spark, tmp_path):
    listings, out, checkpoint = (str(tmp_path / n) for n in ("listings", "progress", "checkpoint"))
    folder = f"Sentinel-2/MSI/L1C/2024/02/01/{_name(1)}"

    def listed(*rows):
        (spark.createDataFrame([(root, f"{folder}/{name}", size, at) for root, name, size, at in rows],
                               "root string, key string, size long, at long")
         .select("root", "key", "size", F.timestamp_seconds("at").alias("modified")).write.mode("append").parquet(listings))
        arrivals.follow_arrivals(spark, listings, "source", "mirror", out, checkpoint).awaitTermination()
        return [(r.product, r.objects, r.arrived, r.ready_at and r.ready_at.timestamp())
                for r in arrivals.product_arrivals(spark, out).collect()]

    assert listed(("mirror", "a", 5, 3), ("mirror", "other", 1, 3)) == []
    # An empty object, a copy cut short and a repeated row.
    assert listed(("source", "a", 5, 1), ("source", "b", 0, 1), ("source", "c", 9, 1), ("source", "a", 5, 1),
                  ("mirror", "c", 4, 4), ("elsewhere", "b", 0, 4)) == [(_name(1), 3, 1, None)]
    assert listed(("mirror", "b", 0, 8), ("mirror", "c", 9, 6)) == [(_name(1), 3, 3, 8.0)]
    assert listed(("mirror", "c", 4, 4)) == [(_name(1), 3, 3, 8.0)]
