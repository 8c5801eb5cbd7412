"""Cube write, append, resume, rechunk and streaming ingest on the sf0.01 tables."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from scenecube.operators import cube as C
from scenecube.sources import tables
from scenecube.streaming import ingest

CUTOFF = "2022-01-01 00:00:00"
KEY = ["tile", "band_group", "sensing_time", "band", "cy", "cx"]


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return tables.load_rasters(spark, folder), tables.load(spark, folder, "band_layout")


def _rows(spark, root):
    df = C.read_cube(spark, root).select(*KEY, "product", "time_idx", "ct", F.xxhash64("pixels").alias("px"))
    return sorted(tuple(r) for r in df.collect())


def test_append_rerun_changes_nothing(spark, inputs, tmp_path):
    rasters, layout = inputs
    early, late = C.split_by_arrival(rasters, CUTOFF)
    root = str(tmp_path / "cube")
    C.cube_write(spark, early, layout, root)
    C.cube_append(spark, late, layout, root)
    once = _rows(spark, root)
    C.cube_append(spark, late, layout, root)
    assert _rows(spark, root) == once
    # Every stored time of a (tile, year, group) holds a distinct index 0..n-1.
    times = C.read_times(spark, root)
    bad = (times.groupBy("tile", "year", "band_group")
           .agg(F.count("*").alias("n"), F.count_distinct("time_idx").alias("d"), F.max("time_idx").alias("m"))
           .filter("n <> d OR m <> n - 1"))
    assert bad.count() == 0


def test_interrupted_append_resumes_without_duplicates(spark, inputs, tmp_path):
    rasters, layout = inputs
    early, late = C.split_by_arrival(rasters, CUTOFF)
    whole = str(tmp_path / "whole")
    C.cube_write(spark, early, layout, whole)
    C.cube_append(spark, late, layout, whole)

    root = str(tmp_path / "stopped")
    C.cube_write(spark, early, layout, root)
    # A stop after some planes of the append were written but before its time rows were.
    stored = C.read_times(spark, root)
    images = C.R.image_catalog(late, layout)
    plan = C.assign_time_index(C.pick_winners(C.group_completeness(images, layout)), layout, stored)
    part = plan.filter(F.col("band_group") == "B02_B03_B04_B08")
    C.write_planes(C.planes_for_plan(late, layout, part).filter("cy = 0"), root, mode="append")
    C.cube_append(spark, late, layout, root)
    assert _rows(spark, root) == _rows(spark, whole)


def test_rechunk_keeps_every_value(spark, inputs, tmp_path):
    rasters, layout = inputs
    root = str(tmp_path / "cube")
    C.cube_write(spark, rasters, layout, root)
    cube = C.read_cube(spark, root)
    out = C.rechunk(cube, C.read_georef(spark, root), 24, 24, {"B01_B09_B10": 160, "B02_B03_B04_B08": 40,
                                                              "B05_B06_B07_B8A_B11_B12": 80})

    def values(df):
        e = df.select("tile", "sensing_time", "band", "row0", "col0", "w", F.posexplode("pixels").alias("i", "v"))
        return e.select("tile", "sensing_time", "band", (F.col("row0") + F.floor(F.col("i") / F.col("w"))).alias("r"),
                        (F.col("col0") + F.col("i") % F.col("w")).alias("c"), "v")

    a, b = values(cube), values(out)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert out.filter("h > 24 OR w > 24").count() == 0


def test_stream_ingest_equals_batch_and_restart_adds_nothing(spark, inputs, tmp_path):
    rasters, layout = inputs
    landing = tmp_path / "landing"
    landing.mkdir()
    # Land the rasters as three files in arrival order; the last holds repeats of the first.
    t = F.col("modified").cast("double")
    mid = rasters.select(F.percentile_approx(t, 0.5)).first()[0]
    parts = [rasters.filter(t <= mid), rasters.filter(t > mid), rasters.filter(t <= mid).limit(20)]
    for i, p in enumerate(parts):
        stage = tmp_path / f"stage{i}"
        p.coalesce(1).write.parquet(str(stage))
        for name in os.listdir(stage):
            if name.endswith(".parquet"):
                shutil.move(str(stage / name), str(landing / f"arrival-{i}.parquet"))
    root, ckpt = str(tmp_path / "cube"), str(tmp_path / "ckpt")
    ingest.cube_ingest_stream(spark, str(landing), layout, root, ckpt, files_per_trigger=1).awaitTermination()
    streamed = C.read_cube(spark, root).select(*KEY, "product", F.xxhash64("pixels").alias("px"))

    batch_root = str(tmp_path / "batch")
    C.cube_write(spark, rasters, layout, batch_root, order="arrival")
    batch = C.read_cube(spark, batch_root).select(*KEY, "product", F.xxhash64("pixels").alias("px"))
    assert sorted(streamed.collect()) == sorted(batch.collect())

    before = _rows(spark, root)
    ingest.cube_ingest_stream(spark, str(landing), layout, root, ckpt).awaitTermination()
    assert _rows(spark, root) == before
