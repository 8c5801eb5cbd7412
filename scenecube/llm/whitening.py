"""Whitening of embeddings from an exact, bit-sliced scatter matrix.

Entries become integers. Each block of rows is cut into bit planes: one bit of one
dimension over all rows, packed into 64-bit words. The population counts of the ANDs of
two planes, weighted by their places, add up to the exact sum of products of two dimensions.
Blocks are added up by Spark; the matrix is centred as integers before its eigenvectors
are taken, so no precision is lost however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenecube.llm import words as W

#: Entries are counted in steps of 1 / SCALE.
SCALE = 64
COMPONENTS = 32
#: Rows whose bit planes are multiplied at once.
BLOCK = 1 << 16
#: Entries from here on count as not finite: their products would not fit the exact sums.
LARGEST = float(1 << 34)


def integer_vectors(column: pa.Array, dimensions: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors and their entries as integers, ``floor(SCALE * entry)``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    length = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    ends = np.cumsum(length)
    bad = np.r_[0, np.cumsum(~(np.abs(values) < LARGEST))]
    usable = (bad[ends] == bad[ends - length]) & column.is_valid().to_numpy(zero_copy_only=False)
    kept = np.flatnonzero(usable)
    vectors = np.zeros((len(kept), max(dimensions, int(length[kept].max(initial=0)))), np.int64)
    row = np.repeat(np.arange(len(kept)), length[kept])
    vectors[row, W.ragged(np.zeros(len(kept), np.int64), length[kept])] = np.floor(
        SCALE * values[W.ragged((ends - length)[kept], length[kept])])
    return kept, vectors


def cross_products(vectors: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of dimensions, as Python integers.

    Dimension 0 of the result is a constant 1, so its row holds the sums of the others.
    """
    n, d = vectors.shape
    shift = np.r_[0, vectors.min(axis=0)].astype(np.int64)
    shifted = np.concatenate([np.ones((1, n), np.int64), vectors.T - shift[1:, None]])
    bits = [max(1, int(x).bit_length()) for x in shifted.max(axis=1, initial=0)]
    planes = np.zeros((sum(bits), -(-n // 64) * 8), np.uint8)
    weight = np.array([1 << k for b in bits for k in range(b)], object)
    at = 0
    for one, b in zip(shifted, bits):
        for k in range(b):
            planes[at, :-(-n // 8)] = np.packbits((one >> k & 1).astype(bool))
            at += 1
    words = planes.view(np.uint64)
    both = np.zeros((len(words), len(words)), object)
    for k in range(len(words)):
        both[k, k:] = both[k:, k] = np.bitwise_count(words[k:] & words[k]).sum(axis=1, dtype=np.int64)
    first = np.cumsum([0, *bits[:-1]])
    sums = np.add.reduceat(np.add.reduceat(both * weight * weight[:, None], first, axis=0), first, axis=1)
    # Undo the shift: (u + a)(v + b) = uv + av + bu + ab, summed over the rows.
    a = shift.astype(object)
    return sums + a[:, None] * sums[0] + a * sums[:, :1] + n * a[:, None] * a


def _products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def rows() -> pa.RecordBatch:
        d = max(v.shape[1] for v in held)
        total = cross_products(np.concatenate([np.pad(v, ((0, 0), (0, d - v.shape[1]))) for v in held]))
        held.clear()
        i, j = np.triu_indices(len(total))
        return pa.record_batch({"i": pa.array(i.astype(np.int32)), "j": pa.array(j.astype(np.int32)),
                                "s": pa.array([Decimal(x) for x in total[i, j]], pa.decimal128(38, 0))})

    for batch in batches:
        held.append(integer_vectors(batch.column("v"))[1])
        if sum(map(len, held)) >= BLOCK:
            yield rows()
    if sum(map(len, held)):
        yield rows()


@dataclass
class Whitening:
    """Sums, count and scaled eigenvectors of the fitted vectors, largest eigenvalue first."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n * vector - sums``, exact; Python integers where 64 bits would not do."""
        largest = self.n * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums.tolist()), default=0)
        if largest ** 2 * max(1, len(self.sums)) < 1 << 63:
            return vectors * self.n - self.sums.astype(np.int64)
        return vectors.astype(object) * self.n - self.sums

    def project(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.n).astype(np.float64) @ self.axes


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all vectors in column ``v``, or None if there is none.

    The driver gets one number for each pair of dimensions. Directions in which the vectors do
    not vary have no component.
    """
    found = vectors.mapInArrow(_products, "i int, j int, s decimal(38,0)").groupBy("i", "j").agg(F.sum("s").alias("s")).collect()
    if not found:
        return None
    d = max(r.j for r in found)
    total = np.zeros((d + 1, d + 1), object)
    for r in found:
        total[r.i, r.j] = total[r.j, r.i] = int(r.s)
    n, sums = total[0, 0], total[0, 1:]
    centred = n * total[1:, 1:] - sums[:, None] * sums
    variance = np.array([[x / (n * n) for x in row] for row in centred], np.float64).reshape(d, d)
    value, vector = np.linalg.eigh(variance)
    value, vector = value[::-1], vector[:, ::-1]
    trace = float(np.trace(variance))
    used = np.flatnonzero(value[:components] > trace * d * np.finfo(float).eps)
    return Whitening(n, sums, vector[:, used] / np.sqrt(value[used]), value[used] / trace if trace else value[used])


def _identity_parts(model: Whitening):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = model.axes.shape[1]
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            _, vectors = integer_vectors(batch.column("v"), len(model.sums))
            z = np.c_[np.ones(len(vectors)), model.project(model.deviations(vectors))]
            total += z.T @ z
        i, j = np.triu_indices(k + 1)
        yield pa.record_batch({"i": pa.array(i.astype(np.int32)), "j": pa.array(j.astype(np.int32)), "s": pa.array(total[i, j])})

    return run


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    parts = vectors.mapInArrow(_identity_parts(model), "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s"))
    mean, error = {}, 0.0
    found = {(r.i, r.j): r.s / model.n for r in parts.collect()}
    mean = {j: s for (i, j), s in found.items() if i == 0}
    for (i, j), s in found.items():
        if i:
            error = max(error, abs(s - mean[i] * mean[j] - (i == j)))
    return error


def _whitened(model: Whitening, error: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = model.axes.shape[1]
        for batch in batches:
            kept, vectors = integer_vectors(batch.column("v"), len(model.sums))
            deviations = model.deviations(vectors)
            z = model.project(deviations)
            n = len(kept) * k
            far = [Decimal(int(x)) for x in (deviations * deviations).sum(axis=1)]
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(kept, k))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(kept))),
                "n": pa.array(np.full(n, model.n)),
                "deviation": pa.array(far, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(kept)), k))),
                "whitened": pa.array(z.ravel()), "explained": pa.array(np.tile(model.explained, len(kept))),
                "identity_error": pa.array(np.full(n, error))})

    return run


_RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
           "identity_error double")


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and principal component: its whitened coordinate.

    ``embeddings`` needs ``vec_id`` and ``embedding`` (an array of numbers); further columns are
    ignored. The whitening is fitted on all vectors. Rows whose vector is null or holds a null, an
    entry that is not finite or one beyond 2**34 are left out; shorter vectors count as filled up
    with zeros. Repeated rows count each time. ``deviation`` is the sum over dimensions of ``(n * entry -
    sum of entries) ** 2`` in steps of 1/64, exact. ``explained`` is the component's share of the
    variance, ``identity_error`` the largest error in the covariance of the result. An empty
    table, or vectors that are all equal, give no rows.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("v"))
    model = fit(vectors.select("v"), components)
    if model is None or not model.axes.shape[1]:
        return embeddings.sparkSession.createDataFrame([], _RESULT)
    return vectors.mapInArrow(_whitened(model, identity_error(vectors.select("v"), model)), _RESULT)
