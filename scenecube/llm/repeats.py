"""Removal of repeated passages: windows of 20 words that already occurred earlier.

Every word that a later occurrence of a window covers goes; the first occurrence
stays. Two passes find the repeated windows:

1. A count-min sketch counts anchors. A window's anchor is the smallest hash among
   its 10-word sequences, so equal windows have equal anchors, and the count of
   an anchor is never below that of its windows. Each task sketches what it
   reads; the sketches are merged by segment.
2. Only windows whose anchor is estimated to occur twice are grouped, exactly, by
   a 128-bit hash. Each task first reduces its own occurrences to one per window,
   so a passage in every document gives one row for each task.

The merged sketch keeps one bit per cell ("twice or more"), two cells per anchor.
It is broadcast: ``2 ** MOST_BITS`` cells bound it to 128 MB. A corpus that
overfills it makes the second pass group more windows and loses none.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube.llm import words as W

WINDOW = 20
ANCHOR = 10
SEGMENT_BITS = 16
LEAST_BITS, MOST_BITS = 18, 29
DEPTH = 2
#: Windows that a task holds before it passes them on, and bytes of text in a block of documents.
HELD = 1_000_000
PART_BYTES = 8 << 20


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:len(values) - step], values[step:])
        done += step
    return values


def window_anchors(words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, their anchors, and the hashes of the anchors that occur, one for each place."""
    start = W.sequence_starts(words, WINDOW)
    if not len(start):
        return start, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    runs = W.sequence_hashes(words.hashes, ANCHOR) | np.uint64(1)
    width = WINDOW - ANCHOR + 1
    least = _slide(runs, width, np.minimum)
    of_window = np.zeros(len(runs) + width - 1, np.uint64)
    of_window[start + width - 1] = least[start]
    picked = _slide(of_window, width, np.maximum) == runs
    return start, least[start], runs[picked]


def _cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    """Per anchor one cell in each row of the sketch, numbered through all rows."""
    shift = np.uint64(64 - bits)
    return np.stack([(W.mix(anchors + np.uint64(k)) >> shift) + np.uint64(k << bits) for k in range(DEPTH)])


def _sketch(bits: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            cell, count = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            segment = cell >> np.uint64(SEGMENT_BITS)
            first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]]) if len(cell) else np.zeros(0, int)
            ends = np.r_[first, len(cell)]
            low = pa.py_buffer(cell.astype(np.uint16))
            more = pa.py_buffer((count > 1).astype(np.uint8))
            binary = lambda data, size: pa.Array.from_buffers(
                pa.binary(), len(first), [None, pa.py_buffer((ends * size).astype(np.int32)), data])
            return pa.record_batch({"segment": pa.array(segment[first].astype(np.int32)),
                                    "cells": binary(low, 2), "more": binary(more, 1)})

        for batch in W.slices(batches, "text"):
            held.append(_cells(window_anchors(W.split_words(batch.column("text")))[2], bits).ravel())
            if sum(map(len, held)) > HELD:
                yield rows()
        if held:
            yield rows()

    return run


def _merge(table: pa.Table) -> pa.Table:
    """One segment of the merged sketch: a bit for every cell that was met twice."""
    cells = np.frombuffer(b"".join(table.column("cells").to_pylist()), np.uint16)
    more = np.frombuffer(b"".join(table.column("more").to_pylist()), np.uint8)
    met = np.bincount(cells, weights=more + 1.0, minlength=1 << SEGMENT_BITS) > 1
    return pa.table({"segment": table.column("segment").slice(0, 1), "twice": pa.array([np.packbits(met).tobytes()], pa.binary())})


def repeated_anchors(spark: SparkSession, docs: DataFrame, bits: int):
    """The merged sketch as a broadcast bit array."""
    twice = np.zeros((DEPTH << (bits - SEGMENT_BITS), (1 << SEGMENT_BITS) // 8), np.uint8)
    merged = (docs.select("text").mapInArrow(_sketch(bits), "segment int, cells binary, more binary")
              .groupBy("segment").applyInArrow(_merge, "segment int, twice binary"))
    for row in merged.toLocalIterator():
        twice[row.segment] = np.frombuffer(row.twice, np.uint8)
    return spark.sparkContext.broadcast(twice.reshape(-1))


def _by_block(ids: np.ndarray, start: np.ndarray, blocks: int) -> dict[str, pa.Array]:
    """Window starts with their documents, as one row for each block of documents."""
    block = ids % blocks
    order = np.argsort(block, kind="stable")
    cuts = np.searchsorted(block[order], np.arange(blocks + 1))
    some = np.flatnonzero(np.diff(cuts))
    pack = lambda x: pa.array([x[order[cuts[k]:cuts[k + 1]]].tobytes() for k in some], pa.binary())
    return {"block": pa.array(some.astype(np.int32)), "gone_ids": pack(ids), "gone_starts": pack(start.astype(np.int32))}


def _first_of_each(a: np.ndarray, b: np.ndarray, ids: np.ndarray, start: np.ndarray):
    """Order by window, document and place, and whether each is its window's first."""
    order = np.lexsort((start, ids, b, a))
    a, b = a[order], b[order]
    return order, np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][:len(order)]


_GONE = "block int, gone_ids binary, gone_starts binary"
_WINDOWS = f"part int, a binary, b binary, ids binary, places binary, {_GONE}"


def _candidates(sketch, bits: int, parts: int):
    """Per task: the first occurrence of each candidate window, packed by part of the hash
    range, and the later ones, which are repeats for certain."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def rows() -> Iterator[pa.RecordBatch]:
            a, b, ids, start = map(np.concatenate, zip(*held))
            held.clear()
            order, first = _first_of_each(a, b, ids, start)
            gone, order = order[~first], order[first]
            done = _by_block(ids[gone], start[gone], parts)
            n = len(done["block"])
            none = pa.nulls(n, pa.binary())
            yield pa.record_batch({"part": done["block"], "a": none, "b": none, "ids": none, "places": none, **done})
            a, b, ids, start = a[order], b[order], ids[order], start[order].astype(np.int32)
            part = ((a >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            cuts = np.searchsorted(part, np.arange(parts + 1))
            some = np.flatnonzero(np.diff(cuts))
            pack = lambda x: pa.array([x[cuts[p]:cuts[p + 1]].tobytes() for p in some], pa.binary())
            yield pa.record_batch({"part": pa.array(some.astype(np.int32)), "a": pack(a), "b": pack(b), "ids": pack(ids),
                                   "places": pack(start), "block": pa.nulls(len(some), pa.int32()),
                                   "gone_ids": pa.nulls(len(some), pa.binary()),
                                   "gone_starts": pa.nulls(len(some), pa.binary())})

        for batch in W.slices(batches, "text"):
            words = W.split_words(batch.column("text"))
            start, anchor, _ = window_anchors(words)
            twice = np.ones(len(start), bool)
            for cell in _cells(anchor, bits):
                twice &= (sketch.value[cell >> np.uint64(3)] >> (~cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            start = start[twice]
            text = words.text[start]
            a = W.sequence_hashes(words.hashes, WINDOW)[start]
            b = W.sequence_hashes(W.mix(words.hashes), WINDOW)[start]
            held.append((a, b, batch.column("doc_id").to_numpy()[text], start - words.first[text]))
            if sum(len(h[0]) for h in held) > HELD:
                yield from rows()
        if held:
            yield from rows()

    return run


def _repeats(parts: int):
    """The windows that are not the first of their kind, by block of documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in W.key_groups(batches, ["part"]):
            known = table.filter(table.column("block").is_valid())
            yield from known.select(["block", "gone_ids", "gone_starts"]).to_batches()
            table = table.filter(table.column("a").is_valid())
            part = table.column("part").to_numpy()
            for p in np.unique(part):
                one = table.filter(pa.array(part == p))
                a, b, ids, place = (np.frombuffer(b"".join(one.column(c).to_pylist()), kind) for c, kind in (
                    ("a", np.uint64), ("b", np.uint64), ("ids", np.int64), ("places", np.int32)))
                order, first = _first_of_each(a, b, ids, place)
                yield pa.record_batch(_by_block(ids[order[~first]], place[order[~first]], parts))

    return run


def _cut(docs: pa.Table, gone: pa.Table) -> pa.Table:
    """The documents of a block without the words that their repeated windows cover."""
    ids = np.frombuffer(b"".join(gone.column("gone_ids").to_pylist()), np.int64)
    starts = np.frombuffer(b"".join(gone.column("gone_starts").to_pylist()), np.int32)
    order = np.argsort(ids, kind="stable")
    ids, starts = ids[order], starts[order]
    of = docs.column("doc_id").to_numpy()
    first, last = np.searchsorted(ids, of), np.searchsorted(ids, of, side="right")
    n_words, n_removed, kept = [], [], []
    for text, a, b in zip(docs.column("text"), first, last):
        found = (text.as_py() or "").encode().split()
        n_words.append(len(found))
        if b > a:
            step = np.zeros(len(found) + 1, np.int32)
            np.add.at(step, starts[a:b], 1)
            np.add.at(step, starts[a:b] + WINDOW, -1)
            found = list(compress(found, (np.cumsum(step[:-1]) == 0).tolist()))
        n_removed.append(n_words[-1] - len(found))
        kept.append(b" ".join(found))
    return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                     "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})


def _prime_from(n: int) -> int:
    """The smallest prime number from ``n`` on: ids modulo a prime fill all blocks, whatever their step."""
    n = max(n, 2)
    while any(n % k == 0 for k in range(2, math.isqrt(n) + 1)):
        n += 1
    return n


def drop_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: every document without its repeated passages.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; further columns are
    ignored. Words are runs of characters other than ASCII white space; the kept
    ones are joined by one space. "Earlier" means a smaller ``doc_id``, or the same
    document and an earlier start. A null text counts as empty; texts of fewer
    than 20 words stay whole. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, int(size // 8).bit_length()))
    parts = _prime_from(int(size // PART_BYTES))
    sketch = repeated_anchors(spark, docs, bits)
    found = (docs.mapInArrow(_candidates(sketch, bits, parts), _WINDOWS)
             .repartition("part").sortWithinPartitions("part")
             .mapInArrow(_repeats(parts), _GONE))
    blocks = docs.select(F.pmod("doc_id", F.lit(parts)).cast("int").alias("block"), "doc_id", "text")
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        _cut, "doc_id long, n_words long, n_removed long, text string")
