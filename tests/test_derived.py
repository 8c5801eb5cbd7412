"""Queries checked against others: sampled requests, nested run reports and the load benchmark."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import frames
from scenecube.plans import jobs, queries


def test_run_report_flattens_back_to_scan_and_stats(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rep = queries.run_report(spark, folder)
    assert rep.count() == rep.select("run_id").distinct().count()
    flat = (rep.select("run_id", F.explode("results").alias("storage", "m"))
            .select("run_id", "storage", F.explode("m").alias("format", "v")))
    durations = flat.select("run_id", "storage", "format", F.posexplode("v.durations").alias("i", "duration")) \
        .select("run_id", "storage", "format", (F.col("i") + 1).alias("repeat"), "duration")
    scan = queries.run_log_scan(spark, folder).select("run_id", "storage", "format", "repeat", "duration")
    assert sorted(durations.collect()) == sorted(scan.collect())
    stats = flat.select("run_id", "storage", "format", F.col("v.total_duration").alias("total"),
                        F.col("v.std_durations").alias("std"), F.col("v.stderr_durations").alias("stderr"))
    want = queries.run_stats(spark, folder).select("run_id", "storage", "format", "total", "std", "stderr")
    def norm(rows):
        return sorted(tuple(frames.norm(x) for x in r) for r in rows)
    assert norm(stats.collect()) == norm(want.collect())


def test_layout_footprint_counts_every_stored_file(spark, data_root):
    from scenecube.plans import stores
    folder = os.path.join(data_root, "sf0.01")
    got = {r.layout: r for r in queries.layout_footprint(spark, folder).collect()}
    roots = {"cube": stores.ensure_cube(spark, folder), "scene_store": stores.ensure_scene_store(spark, folder),
             "archives": stores.ensure_cube_archives(spark, folder)}
    for name, root in roots.items():
        paths = [os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs]
        assert got[name].files == len(paths)
        assert got[name].bytes == sum(os.path.getsize(p) for p in paths)
    assert got["archives"].data_files == len([p for p in os.listdir(roots["archives"]) if p.endswith(".zip")]) + \
        len([f for d, _, fs in os.walk(os.path.join(roots["archives"], "_index")) for f in fs if f.endswith(".parquet")])


def test_load_benchmark_times_the_pixels(spark):
    requests = spark.createDataFrame([("32TQM", 2020)], "tile string, year int")
    series = requests.selectExpr("'10m' AS band_group", "timestamp'2020-01-01' AS sensing_time", "'B02' AS band", "1 AS h", "1 AS w")
    loaders = {"cube": lambda _: series.withColumn("pixels", F.raise_error(F.lit("pixels were assembled")))}
    with pytest.raises(Exception, match="pixels were assembled"):
        jobs.load_benchmark(spark, requests, loaders, repeats=1)
