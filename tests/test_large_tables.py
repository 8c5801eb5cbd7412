"""What is moved between tasks grows with the tables, not with pairs of their rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scenecube.operators import cube as C
from scenecube.operators import scene_metadata as SM


@pytest.fixture
def spread(spark):
    """Small tables are neither broadcast nor gathered in one task, as if they were large."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


def _planes(spark):
    """Eight times of an image of 4 by 4 pixels in four planes."""
    planes = spark.range(32).selectExpr(
        "'35VLH' AS tile", "2024 AS year", "'G' AS band_group", "timestamp_seconds(id div 4) AS sensing_time", "'B02' AS band",
        "int(id % 2) AS cy", "int(id div 2 % 2) AS cx", "'p' AS product", "0 AS band_idx", "int(id div 4) AS time_idx",
        "0 AS ct", "int(id % 2) * 2 AS row0", "int(id div 2 % 2) * 2 AS col0", "2 AS h", "2 AS w", "array(int(id), 0, 2, 3) AS pixels")
    return spark.createDataFrame(planes.collect(), planes.schema)


def test_rechunked_planes_lie_in_the_task_of_their_file(spark, spread, tmp_path):
    georef = spark.createDataFrame([("35VLH", 2024, "G", 4, 4)], "tile string, year int, band_group string, height int, width int")
    planes = C.rechunk(_planes(spark), georef, 3, 3, {"G": 4})
    places = [(r.ct, r.task) for r in planes.select("ct", F.spark_partition_id().alias("task")).collect()]
    assert len(places) == 32 and len(set(places)) == 2
    C.write_compacted(planes, str(tmp_path / "cube"), gathered=True)
    back = spark.read.parquet(str(tmp_path / "cube"))
    assert back.select(F.input_file_name()).distinct().count() == 2
    values = lambda df: df.select(F.explode("pixels").alias("v")).agg(F.count("v"), F.sum("v")).first()
    assert values(back) == values(_planes(spark))


def test_planes_are_measured_where_they_are_read(spark, spread):
    planes = _planes(spark)
    found = SM.measure_planes(planes, planes.filter("time_idx < 2").select("tile", "year", "band_group", "sensing_time"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "array_min" in plan[plan.index("Join"):]  # below the join
    rows = found.collect()
    assert sorted((r.nodata_pixels, r.min_value, r.max_value) for r in rows) == [
        (1, 0, 3), (1, 0, 3), (1, 0, 3), (1, 0, 4), (1, 0, 5), (1, 0, 6), (1, 0, 7), (2, 0, 3)]
