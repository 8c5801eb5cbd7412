"""Benchmark decontamination by greedy string tiling.

A document leaks a test item when it covers enough of the item's words, in whatever
order. Shared sequences of five words are the seeds. For each document and item
that share some, the longest common run of words is marked again and again, never
using a word of either side twice; the marked share of the item is its coverage.
Moved sentences still count, scattered words do not.

Items are a stated set that every document is compared with. They are taken in blocks
of bounded size, each held by all tasks during one pass over the documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube.llm import words as W
from scenecube.llm.tables import drop_documents

SEED_WORDS = 5
LEAST_COVERAGE = 0.5
BLOCK_BYTES = 16 << 20
_FILTER_BITS = 20


def tile(runs: Iterable[tuple[int, int, int]], shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(place in document, place in item, length)`` out of common runs.

    The longest run is marked first, among equal ones the earliest. What another tile
    has taken from a run is cut off, and the rest competes again with its new length.
    """
    heap = [(-length, a, b) for a, b, length in runs]
    heapq.heapify(heap)
    taken_a: set[int] = set()
    taken_b: set[int] = set()
    tiles = []
    while heap:
        length, a, b = heapq.heappop(heap)
        free = [a + k not in taken_a and b + k not in taken_b for k in range(-length)]
        if all(free):
            tiles.append((a, b, -length))
            taken_a.update(range(a, a - length))
            taken_b.update(range(b, b - length))
            continue
        begin = 0
        for k, is_free in enumerate([*free, False]):
            if not is_free:
                if k - begin >= shortest:
                    heapq.heappush(heap, (begin - k, a + begin, b + begin))
                begin = k + 1
    return tiles


class Items:
    """Test items of one block with the places of their seeds of ``size`` words, ordered by hash."""

    def __init__(self, ids: list, texts: list[str], size: int = SEED_WORDS):
        self.size = size
        words = W.split_words(pa.array(texts, pa.string()), W.PUNCTUATION, fold=True)
        start = W.sequence_starts(words, size)
        seeds = W.sequence_hashes(words.hashes, size)[start]
        order = np.argsort(seeds, kind="stable")
        self.ids, self.counts, self.seeds = np.array(ids), words.counts, seeds[order]
        self.item = words.text[start][order]
        self.place = (start - words.first[words.text[start]])[order]
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def runs(self, seeds: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
        """``item, place in batch, place in item, length`` of all common runs of words."""
        near = np.flatnonzero(self.known[seeds >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.seeds, seeds[near])
        count = np.searchsorted(self.seeds, seeds[near], side="right") - low
        at = W.ragged(low, count)
        a, b, item = np.repeat(start[near], count), self.place[at], self.item[at]
        order = np.lexsort((a, a - b, item))
        a, b, item = a[order], b[order], item[order]
        new = np.r_[True, (np.diff(a) != 1) | (np.diff(b) != 1) | (np.diff(item) != 0)][:len(a)]
        first = np.flatnonzero(new)
        return item[first], a[first], b[first], np.diff(np.r_[first, len(a)]) + self.size - 1


def _leaks(items, least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in ((batch, block) for batch in W.slices(batches, "text") for block in items.value):
            words = W.split_words(batch.column("text"), W.PUNCTUATION, fold=True)
            start = W.sequence_starts(words, block.size)
            item, a, b, length = block.runs(W.sequence_hashes(words.hashes, block.size)[start], start)
            doc = words.text[a]
            order = np.lexsort((item, doc))
            item, a, b, length, doc = (x[order] for x in (item, a, b, length, doc))
            first = np.flatnonzero(np.r_[True, (np.diff(doc) != 0) | (np.diff(item) != 0)][:len(doc)])
            rows = []
            if len(first):
                most = np.add.reduceat(length, first)
                upto = np.r_[first[1:], len(doc)]
                for k in np.flatnonzero(most >= least * block.counts[item[first]]):
                    at = slice(first[k], upto[k])
                    tiles = tile(zip(a[at].tolist(), b[at].tolist(), length[at].tolist()), block.size)
                    coverage = sum(t[2] for t in tiles) / int(block.counts[item[first[k]]])
                    if coverage >= least:
                        rows.append((doc[first[k]], item[first[k]], coverage, len(tiles), max(t[2] for t in tiles)))
            docs, found, coverage, tiles, longest = zip(*rows) if rows else [()] * 5
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(docs, pa.int64())),
                "item_id": pa.array(block.ids[list(found)] if rows else [], pa.int64()),
                "coverage": pa.array(coverage, pa.float64()), "n_tiles": pa.array(tiles, pa.int32()),
                "longest": pa.array(longest, pa.int32())})

    return run


def _by_seed(ids: list, texts: list[str]) -> list[Items]:
    """Items with seeds of five words, and shorter ones with a seed of all their words."""
    size = np.minimum(W.split_words(pa.array(texts, pa.string()), W.PUNCTUATION, fold=True).counts, SEED_WORDS)
    return [Items([ids[k] for k in at], [texts[k] for k in at], n)
            for n in range(1, SEED_WORDS + 1) if len(at := np.flatnonzero(size == n))]


def _blocks(items: DataFrame) -> Iterator[list[Items]]:
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size > BLOCK_BYTES:
            yield _by_seed(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _by_seed(ids, texts)


def find_leaks(spark: SparkSession, docs: DataFrame, items: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, n_tiles, longest``: documents that hold test items of ``items(item_id, text)``.

    Only pairs with a coverage of at least ``least`` are returned. Words are runs of letters,
    digits and non-ASCII characters in lower case. An item with fewer than five words is found
    where all of them stand together. Items without an id or a word are never found, nor are null or empty
    documents. Repeated rows of either table give repeated results.
    """
    lower = lambda df, key: df.select(key, F.lower("text").alias("text"))
    found = spark.createDataFrame([], "doc_id long, item_id long, coverage double, n_tiles int, longest int")
    for block in _blocks(lower(items.dropna(subset=["item_id", "text"]), "item_id")):
        held = spark.sparkContext.broadcast(block)
        found = found.union(lower(docs, "doc_id").mapInArrow(_leaks(held, least), found.schema))
    return found


def drop_leaks(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item."""
    return drop_documents(docs, find_leaks(spark, docs, items))
