"""Patch series from packed archives and their benchmark, on small made-up images."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from scenecube.plans import jobs
from scenecube.sources import rasters as R

PRODUCT = "S2A_MSIL1C_20240216T095029_N0510_R079_T35VLH_20240301T000000.SAFE"


@pytest.fixture(scope="module")
def images(spark):
    """One image of 6 by 6 pixels, and a layout that cuts it into nine chunks."""
    image = (f"/m/{PRODUCT}/B01.jp2", PRODUCT, "B01", "EPSG:32635", "| 60.00, 0.00, 300000.00|\n| 0.00,-60.00, 6800040.00|\n| 0.00, 0.00, 1.00|",
             6, 6, list(range(36)), dt.datetime(2024, 3, 1))
    layout = spark.createDataFrame([("B01", "G", 0, 60, 2, 2, 2)], "band string, band_group string, band_idx int, "
                                   "resolution int, time_chunk int, y_chunk int, x_chunk int")
    return spark.createDataFrame([image], R.RASTER_SCHEMA), layout


def test_each_format_is_loaded_once_for_each_run(spark):
    """The warm-up also gives the shapes."""
    requests = spark.createDataFrame([("32TQM", 2020)], "tile string, year int")
    series = requests.selectExpr("'10m' AS band_group", "timestamp'2020-01-01' AS sensing_time", "explode(array('B02', 'B03')) AS band",
                                 "1 AS h", "2 AS w", "array(1, 2) AS pixels")
    loads = []
    log = jobs.load_benchmark(spark, requests, {"cube": lambda r: loads.append(1) or series}, repeats=2)
    assert len(loads) == 3
    last = log.orderBy(F.size(F.col("results.temp.cube.durations")).desc()).first()
    assert last.results["temp"]["cube"].band_group_shapes == {"10m": [1, 2, 1, 2]}
