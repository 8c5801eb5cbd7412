"""The cube's time axis in order of arrival, kept by a streaming query.

Images arrive as Parquet files. A product's band group gets its place on the time axis when its last
band arrives, behind all that were complete before. Places never change: a scene that was taken
earlier and arrives later goes to the end. Each (tile, year, band group) has a small state with the
times that have a place and the bands of products that are not complete yet; Spark restores it
from the checkpoint after a stop.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from scenecube.operators.common import band_groups
from scenecube.sources import rasters as R

KEY = ["tile", "year", "band_group"]
AXIS_SCHEMA = "tile string, year int, band_group string, sensing_time timestamp, product string, time_idx int"


def place_scenes(images: pd.DataFrame, bands: set[str], known: dict) -> list[tuple[int, str, int]]:
    """New places ``(sensing second, product, position)`` after the arrival of ``images``.

    ``images`` has ``product, band, second`` and ``modified``, in any order; ``known`` is updated. Of
    products that are complete at the same moment, earlier scenes, then lower names, come first.
    """
    placed, waiting, new = set(known["placed"]), known["waiting"], []
    for _, arrived in images.sort_values("modified").groupby("modified"):
        complete = set()
        for second, product, band in zip(arrived["second"], arrived["product"], arrived["band"]):
            if second in placed:
                continue
            here = waiting.setdefault(product, [])
            if band not in here:
                here.append(band)
            if len(here) == len(bands):
                complete.add((int(second), product))
        for second, product in sorted(complete):
            del waiting[product]
            if second not in placed:
                new.append((second, product, len(placed)))
                placed.add(second)
    known["placed"] = sorted(placed)
    return new


def _keep_axis(bands_of: dict[str, set[str]]):
    def run(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = json.loads(state.get[0]) if state.exists else {"placed": [], "waiting": {}}
        new = place_scenes(pd.concat(frames), bands_of[key[2]], known)
        state.update((json.dumps(known),))
        yield pd.DataFrame({
            "tile": [key[0]] * len(new), "year": pd.Series([key[1]] * len(new), dtype="int32"), "band_group": [key[2]] * len(new),
            "sensing_time": pd.to_datetime([n[0] for n in new], unit="s", utc=True), "product": [n[1] for n in new],
            "time_idx": pd.Series([n[2] for n in new], dtype="int32")})

    return run


def stream_time_axis(spark: SparkSession, landing: str, layout: DataFrame, out: str, checkpoint: str,
                     files_per_trigger: int = 1000, available_now: bool = True):
    """Starts the query that appends new places to the Parquet table ``out``; returns the query.

    ``landing`` holds image rows in files that arrive in order of ``modified``, with rows of equal
    ``modified`` in one file. Pixels are not read. Repeated rows and bands outside the layout
    change nothing.
    """
    groups = band_groups(layout)
    images = (spark.readStream.schema(R.RASTER_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
              .select("product", "band", "modified").join(F.broadcast(layout.select("band", "band_group")), "band"))
    images = R.with_name_fields(images).filter("tile IS NOT NULL AND sensing_time IS NOT NULL")
    axis = (images.withColumn("second", F.unix_seconds("sensing_time")).drop("sensing_time").groupBy(*KEY)
            .applyInPandasWithState(_keep_axis({g["band_group"]: set(g["bands"]) for g in groups}), AXIS_SCHEMA,
                                    "known string", "append", GroupStateTimeout.NoTimeout))
    writer = axis.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
