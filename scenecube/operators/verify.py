"""Comparing a mirror with its source by content, and copying what differs.

Files are read in ranges by many tasks, and the checksums of the ranges are put together per file, so
one large file does not keep a single task busy. Sizes and dates decide nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube import fs
from scenecube.operators import transfer

RANGE_BYTES = 64 << 20
_READ = 1 << 20
#: The polynomial of the CRC-32 of zip files, lowest power first.
_POLYNOMIAL = 0xEDB88320


def _times(a: int, b: int) -> int:
    """The product of two polynomials modulo that of the checksum."""
    product = 0
    for k in range(31, -1, -1):
        if a >> k & 1:
            product ^= b
        b = b >> 1 ^ (_POLYNOMIAL if b & 1 else 0)
    return product


def joined_crc32(parts: Iterable[tuple[int, int]]) -> int:
    """The CRC-32 of data in parts, from ``(checksum, number of bytes)`` of each part."""
    total = 0
    for crc, size in parts:
        shift, power = 1 << 31, 1 << 23  # 1 and the shift by one byte
        while size:
            if size & 1:
                shift = _times(shift, power)
            power, size = _times(power, power), size >> 1
        total = _times(shift, total) ^ crc
    return total


def _range_checksums(root: str, size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, lengths = [], []
            for key, number in zip(batch.column("key").to_pylist(), batch.column("number").to_pylist()):
                crc = length = 0
                with fs.open_input(f"{root}/{key}") as f:
                    f.seek(number * size)
                    while length < size and (data := f.read(min(_READ, size - length))):
                        crc, length = zlib.crc32(data, crc), length + len(data)
                sums.append(crc)
                lengths.append(length)
            yield pa.record_batch({"key": batch.column("key"), "number": batch.column("number"),
                                   "crc": pa.array(sums, pa.int64()), "length": pa.array(lengths, pa.int64())})

    return run


def _join_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        crc = [joined_crc32((r["crc"], r["length"]) for r in ranges) for ranges in batch.column("ranges").to_pylist()]
        yield pa.record_batch({"key": batch.column("key"), "crc32": pa.array(crc, pa.int64())})


def file_checksums(files: DataFrame, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``key, crc32`` of ``files(key, size)`` below ``root``, as zip files have it."""
    last = F.greatest(F.ceil(F.col("size") / range_bytes) - 1, F.lit(0)).cast("int")
    ranges = files.select("key", F.explode(F.sequence(F.lit(0), last)).alias("number")).repartition("key", "number")
    found = ranges.mapInArrow(_range_checksums(root.rstrip("/"), range_bytes), "key string, number int, crc long, length long")
    return (found.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("number", "crc", "length"))).alias("ranges"))
            .mapInArrow(_join_ranges, "key string, crc32 long"))


def mirror_verify(spark: SparkSession, source: str, mirror: str, report: str, retries: int = 3) -> DataFrame:
    """Compares every file below ``source`` with its copy below ``mirror`` and copies those that differ.

    Returns and saves to the new folder ``report`` one row per source file: ``key, size,
    source_crc32, mirror_crc32`` (before copying, null if absent) and ``action``: ``new``, ``changed`` or
    ``same``. Copies get their final name when they are whole. ``<report>_copies`` has the status of
    each copy. Files that only the mirror has stay as they are.
    """
    from scenecube.sources.listing import list_objects
    there = list_objects(spark, [source]).select("key", "size")
    copies = list_objects(spark, [mirror]).select("key", "size").join(there.select("key"), "key", "left_semi")
    found = (there.join(file_checksums(there, source).withColumnRenamed("crc32", "source_crc32"), "key")
             .join(copies.select("key", F.col("size").alias("mirror_size")), "key", "left")
             .join(file_checksums(copies, mirror).withColumnRenamed("crc32", "mirror_crc32"), "key", "left"))
    same = (F.col("source_crc32") == F.col("mirror_crc32")) & (F.col("size") == F.col("mirror_size"))
    action = F.when(F.col("mirror_crc32").isNull(), "new").when(same, "same").otherwise("changed")
    found.select("key", "size", "source_crc32", "mirror_crc32", action.alias("action")).write.parquet(report)
    rows = spark.read.parquet(report)
    path = lambda root: F.concat(F.lit(f"{root.rstrip('/')}/"), F.col("key"))
    todo = rows.filter("action <> 'same'").select(path(source).alias("src_path"), path(mirror).alias("dest_path"),
                                                  F.col("size").alias("expected_size"))
    transfer.copy_files(todo, retries=retries).write.parquet(f"{report}_copies")
    return rows
