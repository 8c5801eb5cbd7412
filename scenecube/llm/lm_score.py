"""Language-model scores of documents by stupid backoff over n-gram counts.

A word scores the relative frequency of the longest n-gram that ends with it and
occurs in any other document, times 0.4 for every step down to a shorter one. The
score of a document is the mean logarithm over its words: high for text that the
rest of the corpus makes likely, low for noise.

Counts cover the whole corpus. They are a table of n-grams by ranges of their hash.
Each block of documents adds its distinct n-grams, a compressed row for every range,
and the totals are joined back to its texts. So the table grows with the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube.llm import words as W

ORDER = 3
BACKOFF = 0.4
#: Bytes of text in a block of documents.
BLOCK_BYTES = 8 << 20
#: Ranges of n-gram hashes; a block of documents has one row for each.
RANGES = 1 << 12
#: With more blocks than this for each range, ranges get narrower, so that one always fits in a task.
BLOCKS_PER_RANGE = 8

_PACKER, _UNPACKER = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their lowest bytes first, then the next ones: high bytes are mostly zero."""
    return _PACKER.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(_UNPACKER.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _pack_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [_PACKER.compress(text.as_buffer()) if text.is_valid else None for text in batch.column("text")]
        yield pa.record_batch({"block": batch.column("block"), "doc_id": batch.column("doc_id"),
                               "packed": pa.array(packed, pa.binary())})


def _block_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in a block of documents and the number of its document."""
    hashes, text, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    texts = pa.array([p and _UNPACKER.decompress(p) for p in table.column("packed").to_pylist()], pa.large_binary())
    for batch in W.slices([pa.record_batch({"text": texts})], "text"):
        words = W.split_words(batch.column("text"), W.PUNCTUATION, fold=True)
        hashes.append(words.hashes)
        text.append(words.text + at)
        at += batch.num_rows
    return np.concatenate(hashes), np.concatenate(text)


def _grams(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the ``n``-grams within documents; the empty one stands once before every word."""
    if n == 0:
        return np.arange(len(hashes)), np.zeros(len(hashes), np.uint64)
    start = np.flatnonzero(text[:max(0, len(text) - n + 1)] == text[n - 1:])
    return start, W.sequence_hashes(hashes, n)[start]


def _distinct_grams(hashes: np.ndarray, text: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of up to ``order`` words by rising hash, and how often each occurs."""
    found = [np.unique(_grams(hashes, text, n)[1], return_counts=True) for n in range(order + 1)]
    grams, times = (np.concatenate(part) for part in zip(*found))
    sort = np.argsort(grams)
    return grams[sort], times[sort]


def _count(order: int, ranges: int):
    """The n-gram table of a block: a row for each range of hashes in which it has any."""
    def run(table: pa.Table) -> pa.Table:
        grams, times = _distinct_grams(*_block_words(table), order)
        where = ((grams >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(where, prepend=-1))
        rows = list(zip(cuts, [*cuts[1:], len(grams)]))
        return pa.table({"range": where[cuts], "block": pa.array([table.column("block")[0].as_py()] * len(cuts), pa.int32()),
                         "grams": pa.array([_pack(np.diff(grams[a:b], prepend=np.uint64(0))) for a, b in rows], pa.binary()),
                         "times": pa.array([_pack(times[a:b]) for a, b in rows], pa.binary())})

    return run


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the counts of each block by those of all blocks."""
    for table in W.key_groups(batches, ["range"]):
        grams = [np.cumsum(_unpack(g)) for g in table.column("grams").to_pylist()]
        times = np.concatenate([_unpack(t) for t in table.column("times").to_pylist()])
        _, place = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(place, weights=times)[place].astype(np.int64)
        ends = np.cumsum([len(g) for g in grams])
        packed = pa.array([_pack(t) for t in np.split(totals, ends[:-1])], pa.binary())
        yield from table.select(["range", "block"]).append_column("totals", packed).combine_chunks().to_batches()


def _score(order: int):
    def run(table: pa.Table, counted: pa.Table) -> pa.Table:
        docs, (hashes, text) = table.select(["doc_id"]), _block_words(table)
        known, _ = _distinct_grams(hashes, text, order)
        packed = counted.sort_by("range").column("totals").to_pylist()
        totals = np.concatenate([np.zeros(0, np.int64), *(_unpack(t).view(np.int64) for t in packed)])
        elsewhere = []  # by order and by first word: how often the n-gram occurs in other documents
        for n in range(order + 1):
            start, grams = _grams(hashes, text, n)
            grams, place = np.unique(grams, return_inverse=True)  # sorted, as looking up is faster in order
            place = np.searchsorted(known, grams)[place]
            _, here, own = np.unique(text[start] * np.int64(len(known) + 1) + place, return_inverse=True, return_counts=True)
            elsewhere.append(np.zeros(len(hashes), np.int64))
            elsewhere[-1][start] = totals[place] - own[here]
        n_words = np.bincount(text, minlength=len(docs)) if len(text) else np.zeros(len(docs), np.int64)
        # Start with a word that occurs nowhere else, then let ever longer n-grams override.
        place = np.arange(len(hashes)) - (np.cumsum(n_words) - n_words)[text]
        longest = np.minimum(place + 1, order)
        score = np.log(BACKOFF / np.maximum(1, elsewhere[0])) + (longest - 1) * np.log(BACKOFF)
        for n in range(1, order + 1):
            last = np.flatnonzero(place >= n - 1)
            seen = elsewhere[n][last - n + 1]
            last, seen = last[seen > 0], seen[seen > 0]
            score[last] = np.log(seen / elsewhere[n - 1][last - n + 1]) + (longest[last] - n) * np.log(BACKOFF)
        total = np.bincount(text, weights=score, minlength=len(docs)) if len(text) else np.zeros(len(docs))
        return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(n_words.astype(np.int64)),
                         "log_score": pa.array(total, mask=n_words == 0),
                         "mean_log_score": pa.array(total / np.maximum(1, n_words), mask=n_words == 0)})

    return run


def backoff_scores(spark: SparkSession, docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` (natural logarithms) for every document.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. Words are runs
    of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. A
    document without words (null, empty) has null scores. A repeated row counts as
    another document. A word that no other document has scores like 0.4
    occurrences. An empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(1 + size // BLOCK_BYTES)
    blocks = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("block"), "doc_id", "text")
    blocks = blocks.mapInArrow(_pack_texts, "block int, doc_id long, packed binary")
    ranges = max(RANGES, parts // BLOCKS_PER_RANGE)
    totals = (blocks.groupBy("block").applyInArrow(_count(order, ranges), "range long, block int, grams binary, times binary")
              .repartition("range").sortWithinPartitions("range").mapInArrow(_add_up, "range long, block int, totals binary"))
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _score(order), "doc_id long, n_words long, log_score double, mean_log_score double")
