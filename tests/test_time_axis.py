"""The streamed time axis: late scenes, late bands, repeats and a restart.

The image rows are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from scenecube.streaming import time_axis

LAYOUT = "band string, band_group string, band_idx int, resolution int, time_chunk int, y_chunk int, x_chunk int"


def _name(day, made=1):
    return f"S2A_MSIL1C_202402{day:02d}T095029_N0510_R079_T35VLH_2024030{made}T000000.SAFE"


def test_late_scenes_never_move_earlier_ones(spark, tmp_path):
    layout = spark.createDataFrame([("B01", "G", 0, 60, 4, 3, 3), ("B02", "G", 1, 60, 4, 3, 3)], LAYOUT)
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "times", "checkpoint"))

    def land(*rows):
        (spark.createDataFrame([(p, b, m) for p, b, m in rows], "product string, band string, m long")
         .select("product", "band", F.timestamp_seconds("m").alias("modified")).coalesce(1).write.mode("append").parquet(landing))
        time_axis.stream_time_axis(spark, landing, layout, out, checkpoint, files_per_trigger=1).awaitTermination()
        rows = spark.read.schema(time_axis.AXIS_SCHEMA).parquet(out).orderBy("time_idx").collect()
        return [(r.product, r.time_idx) for r in rows]

    both = lambda product, at: ((product, "B01", at), (product, "B02", at))
    # The scene of the 9th has one band yet; those of the 5th and 7th are complete at the same moment.
    first = land((_name(9), "B01", 10), (_name(9), "TCI", 11), *both(_name(7), 12), *both(_name(5), 12))
    assert first == [(_name(5), 0), (_name(7), 1)]
    # Its second band, a scene taken earlier, a reprocessed copy and repeated rows arrive after a restart.
    second = land(*both(_name(7), 20), *both(_name(5, made=2), 21), (_name(9), "B02", 22), *both(_name(1), 23))
    assert second == [*first, (_name(9), 2), (_name(1), 3)]
    assert land(*both(_name(1), 30)) == second
