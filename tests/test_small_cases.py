"""Operators on small tables built here, with published values and edge rows."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from scenecube.functions import geo
from scenecube.operators import runs as RU
from scenecube.operators import search as SE

# The ten load durations of an example benchmark log and the statistics it reports.
EXAMPLE_DURATIONS = [38.28519129753113, 38.561540842056274, 48.16329765319824, 42.332008600234985,
                     38.86043119430542, 38.90768003463745, 34.59686803817749, 28.583977699279785,
                     36.84263896942139, 37.812105655670166]


def test_run_stats_reproduce_example_log(spark):
    rows = [("r", "network", "cog", i + 1, "35VLH", 2024, d) for i, d in enumerate(EXAMPLE_DURATIONS)]
    rows.append(("r", "network", "cog", 0, "35VLH", 2024, 999.0))  # a warm-up that must be dropped
    m = spark.createDataFrame(rows, "run_id string, storage string, format string, repeat int, tile string, "
                                    "year int, duration double")
    s = RU.run_stats(m).first()
    assert s.n == 10
    assert s.total == pytest.approx(382.94573998451233, rel=1e-12)
    assert s.mean == pytest.approx(38.294573998451234, rel=1e-12)
    assert s.std == pytest.approx(4.7409876432052505, rel=1e-12)
    assert s.stderr == pytest.approx(0.47409876432052506, rel=1e-12)
    last = RU.running_stats(m).filter("repeat = 10").first()
    assert last.total == pytest.approx(s.total) and last.std == pytest.approx(s.std)


def test_transform_text_and_truncating_pixel_conversion(spark):
    text = "| 60.00, 0.00, 300000.00|\n| 0.00,-60.00, 6800040.00|\n| 0.00, 0.00, 1.00|"
    df = spark.createDataFrame([(text,)], "t string").select(geo.parse_transform("t").alias("g"))
    g = df.first().g
    assert (g.ulx, g.xres, g.uly, g.yres) == (300000.0, 60.0, 6800040.0, -60.0)
    # int() truncates toward zero: -0.5 pixels becomes 0, not -1.
    v = spark.range(1).select(geo.to_pixel(F.lit(299970.0), F.lit(300000.0), F.lit(60.0)).alias("c")).first().c
    assert v == 0


def test_search_is_half_open_and_rejects_empty_range(spark):
    # Made-up catalog entries for the test.
    schema = ("item_id string, collection string, properties struct<datetime:string,tileId:string,"
              "processingLevel:string>, assets struct<PRODUCT:struct<alternate:struct<s3:struct<href:string>>>>, "
              "window_start timestamp, window_end timestamp")
    w = dt.datetime(2024, 1, 1)
    rows = [
        ("a", "SENTINEL-2", ("2024-01-01T00:00:00Z", "35VLH", "S2MSI1C"), (((("/b/p/a.SAFE/",),),),), w, w),
        ("b", "SENTINEL-2", ("2024-01-01T23:59:59.999Z", "35VLH", "S2MSI1C"), None, w, w),
        ("c", "SENTINEL-2", ("2024-01-02T00:00:00Z", "35VLH", "S2MSI1C"), None, w, w),
        ("d", "SENTINEL-2", ("2024-01-01T10:00:00Z", "35VLH", "S2MSI2A"), None, w, w),
        ("e", "SENTINEL-2", ("2024-01-01T10:00:00Z", "35vlh", "S2MSI1C"), None, w, w),
    ]
    items = spark.createDataFrame(rows, schema)
    got = SE.stac_search(items, "35VLH", "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z")
    assert sorted(r.item_id for r in got.collect()) == ["a", "b"]
    with pytest.raises(ValueError):
        SE.stac_search(items, "35VLH", "2024-01-02", "2024-01-01")
    days = SE.windowed_search(items, ["35VLH"], 2024, 2025).collect()
    assert {r.item_id: r.window_start.day for r in days} == {"a": 1, "b": 1, "c": 2}
