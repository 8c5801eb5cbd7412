"""Stopped first writes, sessions in other time zones, low zones, folder markers and short copies."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from scenecube.functions import names as N
from scenecube.operators import cube as C
from scenecube.operators import search, transfer
from scenecube.sources import tables

NAME = "S2A_MSIL1C_20230101T003000_N0509_R050_T05VMG_20230101T010000.SAFE"


def test_first_write_stopped_before_its_time_axis_is_resumed(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    rasters, layout = tables.load_rasters(spark, folder), tables.load(spark, folder, "band_layout")
    rows = lambda root: sorted(tuple(r) for r in C.read_cube(spark, root).select(
        "tile", "band_group", "sensing_time", "band", "cy", "cx", "time_idx", F.xxhash64("pixels")).collect())
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    C.cube_write(spark, rasters, layout, whole)
    C.cube_write(spark, rasters, layout, stopped)
    os.rename(f"{stopped}/_times", str(tmp_path / "lost"))
    C.cube_append(spark, rasters, layout, stopped)
    assert rows(stopped) == rows(whole)
    assert C.read_times(spark, stopped).count() == C.read_times(spark, whole).count()


def test_dates_are_utc_in_any_session(spark):
    df = spark.createDataFrame([(NAME,)], "product string")
    read = df.select(N.product_sensing_time("product").cast("long"), F.year(N.in_utc(N.product_sensing_time("product"))))
    want = read.first()
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")  # still 2022 there
        assert read.first() == want == (1672533000, 2023)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_folder_marker_belongs_to_its_product(spark):
    found = spark.createDataFrame([("i", "b", "a/p.SAFE")], "item_id string, bucket string, prefix string")
    objects = spark.createDataFrame([("s3://b", k, 1) for k in ("a/p.SAFE/", "a/p.SAFE/x", "a/p.SAFE", "a/p.SAFE2/x")],
                                    "root string, key string, size long")
    assert {r.key for r in search.product_objects(found, objects).collect()} == {"a/p.SAFE/", "a/p.SAFE/x"}


def test_short_copies_are_retried(tmp_path):
    source = tmp_path / "source"
    source.write_bytes(b"12345")
    n, status, attempts, error = transfer.copy_one(str(source), str(tmp_path / "copy"), retries=2, backoff=0, expected=9)
    assert (n, status, attempts) == (5, "failed", 2) and "5 of 9" in error
