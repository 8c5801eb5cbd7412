"""Publishing a cube as zip archives of plain pixel chunks, for readers without Spark or Parquet.

Chunks are stored uncompressed, and an index has the place of each, so that a reader fetches
one with a single range request.
"""

from __future__ import annotations

import time
import zipfile
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube import fs
from scenecube.sources.images import pixel_arrays

INDEX_SCHEMA = "archive string, member string, n_times int, size bigint, crc32 bigint, data_offset bigint"
_ORDER = ["archive", "member", "time_idx", "band_idx"]


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pixels as unsigned 16-bit little-endian integers, which take half the room in the shuffle."""
    for batch in batches:
        packed = [pixels.astype("<u2").tobytes() for pixels in pixel_arrays(batch.column("pixels"))]
        yield pa.record_batch({**{name: batch.column(name) for name in _ORDER}, "packed": pa.array(packed, pa.binary())})


def _write_archives(dest: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = ((batch.column("archive")[i].as_py(), batch.column("member")[i].as_py(), batch.column("time_idx")[i].as_py(),
                   batch.column("packed")[i].as_buffer()) for batch in batches for i in range(batch.num_rows))
        for archive, of_archive in groupby(planes, itemgetter(0)):
            index = []
            with fs.whole_file(f"{dest}/{archive}") as out, zipfile.ZipFile(out, "w") as packed:
                for member, of_chunk in groupby(of_archive, itemgetter(1)):
                    info, times = zipfile.ZipInfo(member), set()
                    with packed.open(info, "w", force_zip64=True) as chunk:
                        start = out.tell()
                        for _, _, time_idx, pixels in of_chunk:
                            times.add(time_idx)
                            chunk.write(pixels)
                    index.append((archive, member, len(times), info.file_size, info.CRC, start))
            types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*index), types)],
                                  names=["archive", "member", "n_times", "size", "crc32", "data_offset"])

    return run


def publish_archives(spark: SparkSession, planes: DataFrame, dest: str) -> DataFrame:
    """Writes ``<tile>_<year>.zip`` below ``dest``, a folder or URI, and returns the index of their chunks.

    ``planes`` are those of a cube. The member ``<tile>/<year>/<band_group>/data/<ct>.0.<cy>.<cx>`` has the pixels
    of all scenes of that chunk in order of time, band, row and column. The index is kept as
    ``<dest>/_index/version=<n>``. An archive gets its name when it is complete and then replaces an older
    one. It is a single file, so one task writes it, plane by plane; packing and sorting planes is spread.
    """
    year = F.col("year").cast("string")
    member = F.concat_ws("/", "tile", year, "band_group", F.lit("data"),
                         F.concat_ws(".", "ct", F.lit("0"), "cy", "cx"))
    named = planes.select(F.concat("tile", F.lit("_"), year, F.lit(".zip")).alias("archive"), member.alias("member"),
                          "time_idx", "band_idx", "pixels")
    packed = named.mapInArrow(_pack, "archive string, member string, time_idx int, band_idx int, packed binary")
    index = f"{dest}/_index/version={time.time_ns()}"
    (packed.repartition("archive").sortWithinPartitions(*_ORDER).mapInArrow(_write_archives(dest), INDEX_SCHEMA)
     .write.parquet(index))
    return spark.read.parquet(index)
