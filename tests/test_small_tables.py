"""Queries over small hand-written tables whose results are known.

Names, documents and images are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from scenecube.operators import scenes, search
from scenecube.plans import jobs, queries

TILE = "35VLH"
LAYOUT = [("B01", "G", 0, 60, 2, 2, 2), ("B8A", "G", 1, 60, 2, 2, 2), ("B02", "B02_B03_B04_B08", 0, 10, 2, 2, 2)]
LAYOUT_SCHEMA = "band string, band_group string, band_idx int, resolution int, time_chunk int, y_chunk int, x_chunk int"
RASTERS = ("path string, product string, band string, crs string, transform string, height int, width int, "
           "pixels array<int>, modified timestamp")
ITEMS = ("item_id string, collection string, properties struct<datetime: string, tileId: string, processingLevel: string>, "
         "assets struct<PRODUCT: struct<alternate: struct<s3: struct<href: string>>>>, window_start timestamp")
NOW = dt.datetime(2024, 5, 1)


def _name(time, tile=TILE, made="20240301T000000"):
    return f"S2A_MSIL1C_{time}_N0510_R079_T{tile}_{made}.SAFE"


FIRST, AGAIN, LATER = _name("20240216T095029"), _name("20240216T095029", made="20240401T000000"), _name("20240217T095029")


def _document(product, direction, unit="nm"):
    band = lambda name, top: (f'<Spectral_Information physicalBand="{name}"><Wavelength><MIN unit="nm">430</MIN>'
                              f'<MAX unit="{top}">457</MAX></Wavelength></Spectral_Information>')
    return (f"{product}/m.xml", product, "product", '<n1:Level-1C_User_Product xmlns:n1="x"><n1:General_Info><Product_Info><Datatake>'
            f"<SENSING_ORBIT_DIRECTION>{direction}</SENSING_ORBIT_DIRECTION></Datatake></Product_Info><Product_Image_Characteristics>"
            f"<Spectral_Information_List>{band('B1', unit)}{band('B8A', 'nm')}</Spectral_Information_List>"
            "</Product_Image_Characteristics></n1:General_Info></n1:Level-1C_User_Product>", NOW)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables with three products: two of one second, and one that lacks a band."""
    root = str(tmp_path_factory.mktemp("tables"))
    image = lambda product, band, first: (
        f"/m/Sentinel-2/MSI/L1C/2024/02/16/{product}/{band}.jp2", product, band, "EPSG:32635",
        "| 60.00, 0.00, 300000.00|\n| 0.00,-60.00, 6800040.00|\n| 0.00, 0.00, 1.00|", 3, 2, list(range(first, first + 6)), NOW)
    rasters = [image(FIRST, "B01", 10), image(FIRST, "B8A", 20), image(FIRST, "B02", 30), image(AGAIN, "B02", 40),
               image(LATER, "B02", 50), image(LATER, "B01", 60)]
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    write("band_rasters", rasters, RASTERS)
    write("band_layout", LAYOUT, LAYOUT_SCHEMA)
    write("product_xml", [_document(FIRST, "DESCENDING"), _document(AGAIN, "ASCENDING"), _document(LATER, "DESCENDING", "um")],
          "path string, product string, kind string, xml string, modified timestamp")
    return root


def test_planes_of_one_tile_year_and_group(spark, folder):
    got = {(r.sensing_time.day, r.cy, r.cx, r.time_idx, r.h, r.w, tuple(r.pixels)) for r in queries.cube_scan(spark, folder).collect()}
    assert got == {(16, 0, 0, 0, 2, 2, (30, 31, 32, 33)), (16, 1, 0, 0, 1, 2, (34, 35)),
                   (17, 0, 0, 1, 2, 2, (50, 51, 52, 53)), (17, 1, 0, 1, 1, 2, (54, 55))}


def test_missing_bands_and_copies_of_a_product(spark, folder):
    gaps = {(r["product"], r.band, r.tile, r.band_group) for r in queries.missing_band_report(spark, folder).collect()}
    assert gaps == {(AGAIN, "B01", TILE, "G"), (AGAIN, "B8A", TILE, "G"), (LATER, "B8A", TILE, "G")}
    with pytest.raises(ValueError):
        tables = [spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("band_rasters", "band_layout")]
        scenes.missing_band_report(*tables, ["B01", "B8A", "B02"], strict=True)
    copies = {(r["product"], r.n_copies, r.kept) for r in queries.duplicate_products(spark, folder).collect()}
    assert copies == {(FIRST, 2, True), (AGAIN, 2, False)}


def _catalog(spark):
    item = lambda name, time, href="/l1c/a/{0}", tile=TILE: (
        name, "SENTINEL-2", (time, tile, "S2MSI1C"), (((("%s" % href.format(name),),),),) if href else None, NOW)
    items = spark.createDataFrame([
        item("one", "2024-02-16T23:59:59.500Z"), item("one", "2024-02-16T23:59:59.500Z"), item("two", "2024-02-17T00:00:00Z"),
        item("bare", "2024-02-18T10:00:00Z"), item("lost", "2024-02-19T10:00:00Z"), item("other", "2024-02-16T10:00:00Z", tile="32VNM")], ITEMS)
    objects = spark.createDataFrame([("s3://l1c", k, s) for k, s in (
        ("a/one/x", 3), ("a/one/x", 3), ("a/one/y", 0), ("a/two/x", 5), ("a/twofold/x", 7), ("a/lost/x", 2))], "root string, key string, size long")
    return items, objects


def test_objects_of_found_products(spark):
    items, objects = _catalog(spark)
    got = search.product_manifest(items, objects, TILE, "2024-02-16", "2024-02-18", "/mirror/")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("one", "l1c", "a/one/x", 3, "/mirror/a/one/x"), ("one", "l1c", "a/one/y", 0, "/mirror/a/one/y"),
        ("two", "l1c", "a/two/x", 5, "/mirror/a/two/x")]


def test_intake_in_any_time_zone_copies_once_and_reports_each_day(spark, tmp_path):
    items, objects = _catalog(spark)
    for key, size in (("one/x", 3), ("one/y", 0), ("two/x", 5)):
        (tmp_path / "source/a" / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "source/a" / key).write_bytes(b"x" * size)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Helsinki")
        starts = search.windowed_search(items, [TILE], 2024, 2025).selectExpr("unix_seconds(window_start) % 86400 AS s").distinct()
        assert [r.s for r in starts.collect()] == [0]
        got = jobs.yearly_intake(items, objects, [TILE], 2024, 2025, str(tmp_path / "mirror"), {"s3://l1c": str(tmp_path / "source")},
                                 retries=1, status_dir=str(tmp_path / "status"))
        (tmp_path / "mirror/a/one/x").write_bytes(b"changed later")
        rows = {(str(r.day), r.item_id, r.key, r.status) for r in got.collect()}
        days = {(str(r.day), r["items"], r.objects, r.failed, r.status) for r in spark.read.parquet(str(tmp_path / "status/days")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows == {("2024-02-16", "one", "a/one/x", "copied"), ("2024-02-16", "one", "a/one/y", "copied"),
                    ("2024-02-17", "two", "a/two/x", "copied"), ("2024-02-19", "lost", "a/lost/x", "failed")}
    assert days == {("2024-02-16", 1, 2, 0, "complete"), ("2024-02-17", 1, 1, 0, "complete"), ("2024-02-18", 1, 0, 0, "missing"),
                    ("2024-02-19", 1, 1, 1, "failed")}
    assert (tmp_path / "mirror/a/one/x").read_bytes() == b"changed later"
