"""Cutting band images into planes, one at a time, from arrays in memory or strips of a file.

A plane leaves a task as soon as its batch is full, so a task holds one image (or
one strip of an image file) and a few planes, however large the image is. Planes that are
shuffled before they are stored travel packed, in less than half the bytes.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Pixels in a batch of planes; a larger plane is a batch of its own.
BATCH_PIXELS = 1 << 20

PLACE = ("cy", "cx", "row0", "col0", "h", "w")

#: Parquet options of stored planes. Neighbouring pixels are alike, so their differences take fewer bits than they do.
PLANE_FILES = {"compression": "zstd", "parquet.writer.version": "v2", "parquet.enable.dictionary#pixels.list.element": "false"}


class Planes:
    """Planes on their way out of a task, with the columns of the rows they were cut from."""

    def __init__(self, source: pa.RecordBatch, packed: bool = False):
        self.source = source
        self.column = packed_lists if packed else int_lists
        self._clear()

    def _clear(self) -> None:
        self.rows: list[int] = []
        self.places: list[tuple[int, ...]] = []
        self.pixels: list[np.ndarray] = []
        self.size = 0

    def add(self, row: int, strip: np.ndarray, cy: int, row0: int, x_chunk: int) -> Iterator[pa.RecordBatch]:
        """Cuts the strip of image rows from ``row0`` on; yields a batch whenever one is full."""
        for cx, col0 in enumerate(range(0, strip.shape[1], x_chunk)):
            plane = strip[:, col0:col0 + x_chunk]
            if self.size + plane.size > BATCH_PIXELS and self.rows:
                yield self.batch()
            self.rows.append(row)
            self.places.append((cy, cx, row0, col0, *plane.shape))
            self.pixels.append(plane.astype(np.int32).ravel())
            self.size += plane.size

    def batch(self) -> pa.RecordBatch:
        taken = self.source.take(pa.array(self.rows, pa.int64()))
        place = np.array(self.places, np.int32).reshape(-1, len(PLACE))
        columns = {**dict(zip(taken.schema.names, taken.columns)),
                   **{name: pa.array(place[:, k]) for k, name in enumerate(PLACE)},
                   "pixels": self.column(self.pixels)}
        self._clear()
        return pa.record_batch(columns)


def int_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrays of integers as the rows of a list column."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))


def packed_lists(arrays: list[np.ndarray]) -> pa.BinaryArray:
    """Arrays of 32-bit integers as the rows of a binary column, compressed.

    The first bytes of all integers come first, then the second ones and so on, as bytes
    of the same place are alike.
    """
    codec = pa.Codec("zstd", compression_level=1)
    places = (a.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes() for a in arrays)
    return pa.array([len(p).to_bytes(8, "little") + codec.compress(p, asbytes=True) for p in places], pa.binary())


def _packed_size(value: bytes) -> int:
    """Bytes of the integers in a packed row."""
    return int.from_bytes(value[:8], "little")


def _unpacked(value: bytes) -> np.ndarray:
    places = pa.Codec("zstd").decompress(memoryview(value)[8:], _packed_size(value), asbytes=True)
    return np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, packed = batch.drop_columns(["pixels"]), batch.column("pixels").to_pylist()
        full = np.cumsum([_packed_size(value) // 4 for value in packed]) // BATCH_PIXELS
        ends = [0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), len(packed)]
        for a, b in zip(ends, ends[1:]):
            some = kept.slice(a, b - a)
            yield pa.record_batch([*some.columns, int_lists([_unpacked(value) for value in packed[a:b]])],
                                  names=[*some.schema.names, "pixels"])


def unpack_planes(planes: DataFrame) -> DataFrame:
    """Planes that were cut ``packed``, with their pixels as integers again."""
    schema = T.StructType([*(f for f in planes.schema if f.name != "pixels"), T.StructField("pixels", T.ArrayType(T.IntegerType()))])
    return planes.mapInArrow(_unpack, schema)


def pixel_arrays(column: pa.Array) -> Iterator[np.ndarray]:
    """The pixels of each row, without a copy."""
    ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield values[a:b]


def _cut(batches: Iterable[pa.RecordBatch], packed: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        planes = Planes(batch.drop_columns(["pixels"]), packed)
        sides = (batch.column(c).to_pylist() for c in ("height", "width", "y_chunk", "x_chunk"))
        for row, (pixels, h, w, y_chunk, x_chunk) in enumerate(zip(pixel_arrays(batch.column("pixels")), *sides)):
            image = pixels[:h * w].reshape(h, w)
            for cy, row0 in enumerate(range(0, h, y_chunk)):
                yield from planes.add(row, image[row0:row0 + y_chunk], cy, row0, x_chunk)
        if planes.rows:
            yield planes.batch()


def _with_planes(schema: T.StructType, packed: bool) -> T.StructType:
    return T.StructType([*(T.StructField(f.name, f.dataType) for f in schema if f.name != "pixels"),
                         *(T.StructField(name, T.IntegerType()) for name in PLACE),
                         T.StructField("pixels", T.BinaryType() if packed else T.ArrayType(T.IntegerType()))])


def cut_planes(images: DataFrame, packed: bool = False) -> DataFrame:
    """One row per plane of images with ``pixels``, ``height``, ``width``, ``y_chunk``, ``x_chunk``.

    Further columns are kept. ``packed`` pixels are compressed, for a shuffle before :func:`unpack_planes`.
    """
    return images.mapInArrow(lambda batches: _cut(batches, packed), _with_planes(images.schema, packed))


def _halvings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("product", "band", "height", "width", "y_chunk", "x_chunk"))
        for pixels, product, band, h, w, y_chunk, x_chunk in zip(pixel_arrays(batch.column("pixels")), *columns):
            image, level = pixels[:h * w].reshape(h, w), 0
            while image.shape[0] > y_chunk or image.shape[1] > x_chunk:
                image, level = image[::2, ::2], level + 1
                yield pa.record_batch({
                    "product": [product], "band": [band], "level": pa.array([level], pa.int32()),
                    "h": pa.array([image.shape[0]], pa.int32()), "w": pa.array([image.shape[1]], pa.int32()),
                    "pixels": int_lists([image.ravel()])})


def reduced_levels(images: DataFrame) -> DataFrame:
    """Every second row and column of each image, again and again, until one chunk holds it."""
    return (images.select("product", "band", "height", "width", "y_chunk", "x_chunk", "pixels")
            .mapInArrow(_halvings, "product string, band string, level int, h int, w int, pixels array<int>"))


# ---------------------------------------------------------------------------
# Image files
# ---------------------------------------------------------------------------

def transform_text(ulx: float, xres: float, uly: float, yres: float) -> str:
    """The three-row text form of an affine transform without rotation."""
    return (f"| {xres:.2f}, 0.00, {ulx:.2f}|\n| 0.00,{yres:.2f}, {uly:.2f}|\n| 0.00, 0.00, 1.00|")


class NpyBand:
    """A band stored as a ``.npy`` array, read by ranges of rows.

    ``<path>.json`` beside it holds ``crs`` and ``transform``, the six numbers
    ``[ulx, xres, xrot, uly, yrot, yres]``. A reader for another format needs the same
    attributes and methods and the suffix of its files.
    """

    suffix = ".npy"

    def __init__(self, path: str):
        from scenecube import fs
        with fs.open_input(f"{path}.json") as f:
            meta = json.loads(f.read())
        ulx, xres, _, uly, _, yres = meta["transform"]
        self.crs, self.transform = meta["crs"], transform_text(ulx, xres, uly, yres)
        self.file = fs.open_input(path)
        version = np.lib.format.read_magic(self.file)
        header = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
        (self.height, self.width), by_column, self.dtype = header(self.file)
        if by_column:
            raise ValueError(f"{path} is not stored row by row")
        self.start = self.file.tell()

    def rows(self, first: int, last: int) -> np.ndarray:
        """Image rows ``first`` to ``last - 1``."""
        size = self.width * self.dtype.itemsize
        self.file.seek(self.start + first * size)
        return np.frombuffer(self.file.read((last - first) * size), self.dtype).reshape(last - first, self.width)

    def __enter__(self):
        return self

    def __exit__(self, *_) -> None:
        self.file.close()


def read_headers(files: DataFrame, reader=NpyBand) -> DataFrame:
    """Adds ``crs, transform, height, width`` to image files (``path``); no pixel is read."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                with reader(path) as band:
                    found.append((band.crs, band.transform, band.height, band.width))
            crs, transform, height, width = zip(*found) if found else ((),) * 4
            yield pa.record_batch({
                **dict(zip(batch.schema.names, batch.columns)), "crs": pa.array(crs, pa.string()),
                "transform": pa.array(transform, pa.string()), "height": pa.array(height, pa.int32()),
                "width": pa.array(width, pa.int32())})

    added = T.StructType.fromDDL("crs string, transform string, height int, width int")
    return files.mapInArrow(run, T.StructType([*files.schema.fields, *added.fields]))


def planes_of_files(files: DataFrame, reader=NpyBand, packed: bool = False) -> DataFrame:
    """One row per plane of image files with ``path``, ``y_chunk`` and ``x_chunk``.

    A file is read in strips of ``y_chunk`` rows, so memory does not depend on the size of the
    image. Further columns are kept, and ``packed`` is as in :func:`cut_planes`.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = Planes(batch, packed)
            for row, (path, y_chunk, x_chunk) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("path", "y_chunk", "x_chunk")))):
                with reader(path) as band:
                    for cy, row0 in enumerate(range(0, band.height, y_chunk)):
                        strip = band.rows(row0, min(band.height, row0 + y_chunk))
                        yield from planes.add(row, strip, cy, row0, x_chunk)
            if planes.rows:
                yield planes.batch()

    return files.mapInArrow(run, _with_planes(files.schema, packed))
