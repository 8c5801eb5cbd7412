"""Days of the intake calendar, and the number of files of a rewritten cube."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from scenecube.operators import cube as C
from scenecube.operators import search
from scenecube.sources import tables

ITEM = ("item_id string, collection string, properties struct<datetime string, tileId string, processingLevel string>, "
        "assets struct<PRODUCT struct<alternate struct<s3 struct<href string>>>>, window_start timestamp")


def _items(spark, rows):
    return spark.createDataFrame([(i, "SENTINEL-2", (t, tile, "S2MSI1C"), None, None) for i, t, tile in rows], ITEM)


def test_every_day_has_a_window_in_any_time_zone(spark):
    items = _items(spark, [("a", "2024-02-29T00:00:00Z", "35VLH"), ("a", "2024-02-29T00:00:00Z", "35VLH"),
                           ("b", "2024-02-29T23:59:59.900Z", "35VLH"), ("c", "2024-03-01T00:00:00Z", "35VLH"),
                           ("d", "unreadable", "35VLH"), ("e", "2024-05-01T00:00:00Z", None)])
    before = spark.conf.get("spark.sql.session.timeZone")
    for zone in ("UTC", "Europe/Helsinki", "America/Lima"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            days = search.daily_windows(items)
            found = {r.s: (r.e - r.s, r.n_items) for r in days.select(
                F.unix_seconds("window_start").alias("s"), F.unix_seconds("window_end").alias("e"), "n_items").collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
        at = lambda *day: int(dt.datetime(*day, tzinfo=dt.timezone.utc).timestamp())
        assert len(found) == 366 and min(found) == at(2024, 1, 1)
        assert {s: n for s, (_, n) in found.items() if n} == {at(2024, 2, 29): 2, at(2024, 3, 1): 1}
        assert {length for length, _ in found.values()} == {86_400}


def test_calendar_of_asked_tiles_and_of_no_items(spark):
    none = _items(spark, [])
    assert search.daily_windows(none).count() == 0
    assert search.daily_windows(none, ["35VLH", "05VMG"], 2023, 2024).filter("n_items = 0").count() == 730


def test_rewritten_cube_has_fewer_files_and_the_same_values(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    rasters, layout = tables.load_rasters(spark, folder), tables.load(spark, folder, "band_layout")
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    C.cube_write(spark, rasters, layout, old)
    groups = [r.band_group for r in layout.select("band_group").distinct().collect()]
    C.write_compacted(C.rechunk(C.read_cube(spark, old), C.read_georef(spark, old), 24, 24, dict.fromkeys(groups, 64)), new)
    files = lambda root: sum(n.endswith(".parquet") for _, _, names in os.walk(root) for n in names)
    planes = sum(n.endswith(".parquet") for top, _, names in os.walk(old) if "tile=" in top for n in names)
    assert files(new) < planes
    values = lambda root: C.read_cube(spark, root).select(F.explode("pixels").alias("v")).agg(F.count("v"), F.sum("v")).first()
    assert values(new) == values(old)


def test_large_time_chunks_are_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(C, "COMPACTED_PIXELS", 8)
    planes = spark.range(64).selectExpr(
        "'35VLH' AS tile", "2024 AS year", "'G' AS band_group", "0 AS ct", "int(id % 8) AS cy", "int(id div 8) AS cx", "0 AS time_idx",
        "0 AS band_idx", "2 AS h", "1 AS w", "array(int(id), 7) AS pixels")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else these few rows share a task
    try:
        C.write_compacted(planes, str(tmp_path / "cube"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(str(tmp_path / "cube")).groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()
    assert len(files) > 1 and sum(f.n for f in files) == 64
    back = spark.read.parquet(str(tmp_path / "cube")).select(*planes.columns)
    assert back.exceptAll(planes).isEmpty() and planes.exceptAll(back).isEmpty()
