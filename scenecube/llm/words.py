"""Words and word sequences of many texts at once, as NumPy arrays over Arrow buffers.

All texts of a batch are read from one byte buffer: word borders, word hashes and
hashes of word sequences are array operations, with no Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
_STEP = np.uint64(0x2545F4914F6CDD1D)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
#: The same and every other ASCII byte that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, from exponent 0."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the byte offset where each begins (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def release_memory() -> None:
    """Gives freed memory back to the system: Python workers stay alive between tasks."""
    _powers.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` has at most ``limit`` bytes in each, or one row."""
    for batch in batches:
        _, ends = buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto
    release_memory()


@dataclass
class Words:
    """Words of a batch of texts, in order; text ``i`` has words ``first[i]`` to ``first[i + 1] - 1``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hashes of byte ranges; ``fold`` takes A-Z as a-z."""
    size = 1 << max(16, int(len(data)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _BYTES)[data] * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def split_words(texts: pa.Array, breaks: np.ndarray = WHITE, fold: bool = False) -> Words:
    """Maximal runs of bytes that are not in ``breaks``; no word spans two texts."""
    data, ends = buffers(texts)
    inside = ~breaks[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    borders = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
    begins[borders] = inside[borders]
    stops[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(start, end, np.searchsorted(start, ends), word_hashes(data, start, end, fold))


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive words; the last ``n - 1`` words begin none."""
    size = max(0, len(hashes) - n + 1)
    out = hashes[:size].copy()
    for k in range(1, n):
        out *= _STEP
        out += hashes[k:k + size]
    return mix(out + np.uint64(n))


def sequence_starts(words: Words, n: int) -> np.ndarray:
    """Positions at which ``n`` consecutive words of one text begin."""
    text = words.text
    return np.flatnonzero(text[:max(0, len(text) - n + 1)] == text[n - 1:])


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``n``-word sequences.

    A text with fewer words has its whole sequence as the only one; a text
    without words has none.
    """
    every = sequence_hashes(words.hashes, n)
    out = []
    for at, upto in zip(words.first[:-1], words.first[1:]):
        if upto - at >= n:
            out.append(np.unique(every[at:upto - n + 1]))
        else:
            out.append(sequence_hashes(words.hashes[at:upto], int(upto - at)) if upto > at else every[:0])
    return out


def ragged(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...`` (``counts[i]`` of them) for every ``i``, end to end."""
    counts = counts.astype(np.int64)
    total = int(counts.sum())
    return np.arange(total) + np.repeat(first - (np.cumsum(counts) - counts), counts)


def key_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` into tables that hold whole key groups."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for key in keys:
            column = batch.column(key).to_numpy(zero_copy_only=False)
            changed[1:] |= column[1:] != column[:-1]
            changed[0] |= bool(kept) and kept[-1].column(key)[-1].as_py() != column[0]
        cuts = np.flatnonzero(changed)
        if len(cuts):
            whole = [*kept, batch.slice(0, int(cuts[-1]))]
            if sum(b.num_rows for b in whole):
                yield pa.Table.from_batches(whole)
            kept = [batch.slice(int(cuts[-1]))]
        else:
            kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)
