"""Removal of long repeated strings by a radix sort of suffixes that stops at a fixed depth.

Every suffix of every text is ordered by its first ``length`` bytes only. Suffixes that are
equal up to there are exactly the repeated strings. The passes go from a coarse digit to the
whole string and drop suffixes as soon as they are alone:

1. The first digit is the string's anchor, the smallest hash among its 64-byte strings. Equal
   strings have equal anchors. Neighbouring suffixes mostly share one, so they travel as one
   row, a run. Where the text of a whole run occurs again, all its suffixes are settled.
2. Of each different text of a run, one is sorted on against the others with its anchor, by
   digits of 40 bytes, most significant first, in the task that holds the anchor.
3. An anchor with very many different surroundings would overload that task. Its suffixes are
   spread over all tasks by all their bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube.llm import words as W
from scenecube.llm.tables import Scratch

LENGTH = 200
ANCHOR = 64
DIGIT = 40
#: Different runs of one anchor that a task sorts.
CROWD = 20_000
#: Keys with more rows than this, and more than a thousandth of all, are joined where their rows lie.
FREQUENT = 1000


class Hashes:
    """Hashes of any strings within some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverse = W._powers(1 << max(16, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(W._BYTES[data] * self.powers[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return W.mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of each string of ``length`` bytes."""
        n = max(0, len(self.sums) - length)
        return W.mix((self.sums[length:length + n] - self.sums[:n]) * self.inverse[:n])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:len(values) - step], values[step:])
        done += step
    return values


def runs_of(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with one anchor: text, first suffix, number, anchor, hash of all their bytes."""
    n = max(0, len(data) - length + 1)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    whole = np.flatnonzero(text[:n] == text[length - 1:])
    if not len(whole):
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    hashes = Hashes(data)
    every = hashes.every(min(ANCHOR, length))
    anchor = _least(every, length - min(ANCHOR, length) + 1)[whole]
    text = text[whole]
    # A run ends where the string leaves its anchor behind, even if an equal one follows.
    left = every[whole[:-1]] == anchor[:-1]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | left])
    count = np.diff(np.r_[first, len(whole)])
    start = whole[first]
    return text[first], start - ends[text[first]], count, anchor[first], hashes(start, start + count + length - 1)


def _runs(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            data, ends = W.buffers(batch.column("text"))
            # Long texts are taken in pieces; each piece has all bytes of the suffixes that begin in it.
            step = W.SLICE_BYTES if batch.num_rows == 1 else max(1, len(data))
            for at in range(0, max(1, len(data)), step):
                piece = data[at:at + step + length - 1]
                text, start, count, anchor, whole = runs_of(piece, ends if batch.num_rows > 1 else np.array([0, len(piece)]), length)
                text = pa.array(text)
                yield pa.record_batch({
                    "id": batch.column("id").take(text), "key": batch.column("key").take(text),
                    "at": pa.array(start + at), "n": pa.array(count.astype(np.int32)),
                    "anchor": pa.array(anchor.view(np.int64)), "whole": pa.array(whole.view(np.int64))})

    return run


def _texts_of_runs(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, key, text, runs in zip(*(batch.column(c) for c in ("id", "key", "text", "runs"))):
                raw, runs = memoryview(text.as_buffer()), runs.values
                at, n = runs.field("at").to_numpy(), runs.field("n").to_numpy()
                yield pa.record_batch({
                    "anchor": runs.field("anchor"), "id": pa.array([id_.as_py()] * len(at), pa.int64()),
                    "key": pa.array([key.as_py()] * len(at), pa.int64()), "at": pa.array(at), "n": pa.array(n),
                    "bytes": pa.array([bytes(raw[a:a + k + length - 1]) for a, k in zip(at.tolist(), n.tolist())], pa.binary())})

    return run


def sorted_groups(group: np.ndarray, start: np.ndarray, hashes: Hashes, length: int) -> np.ndarray:
    """Which of the strings at ``start`` occur twice within their ``group``.

    One pass for each digit: strings are ordered by it within their group, groups are split
    where it differs, and strings that are alone are done.
    """
    left = np.arange(len(start))
    for depth in range(0, length, DIGIT):
        digit = hashes(start[left] + depth, start[left] + min(depth + DIGIT, length))
        order = np.lexsort((digit, group))
        left, group, digit = left[order], group[order], digit[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])][:len(left)]
        alone = new & np.r_[new[1:], True][:len(left)]
        group = np.cumsum(new)[~alone]
        left = left[~alone]
    return left


def _suffixes(table: pa.Table) -> tuple[np.ndarray, np.ndarray, Hashes]:
    """All suffixes of the runs in a table: the row of each, its place in the joined bytes, their hashes."""
    data, ends = W.buffers(table.column("bytes"))
    n = table.column("n").to_numpy()
    return np.repeat(np.arange(len(n)), n), W.ragged(ends[:-1], n), Hashes(data)


def _sort(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in W.key_groups(batches, ["anchor"]):
            row, start, hashes = _suffixes(table)
            found = np.sort(sorted_groups(table.column("anchor").to_numpy()[row], start, hashes, length))
            # Neighbouring suffixes leave as one run.
            first = np.flatnonzero(np.r_[True, (np.diff(found) != 1) | (np.diff(row[found]) != 0)][:len(found)])
            of = pa.array(row[found[first]])
            inside = found[first] - np.searchsorted(row, row[found[first]])
            yield pa.record_batch({
                "id": table.column("id").take(of).combine_chunks(), "key": table.column("key").take(of).combine_chunks(),
                "at": pa.array(table.column("at").to_numpy()[row[found[first]]] + inside),
                "n": pa.array(np.diff(np.r_[first, len(found)]).astype(np.int32))})
        W.release_memory()

    return run


def _single_suffixes(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, hashes = _suffixes(pa.Table.from_batches([batch]))
            half = length // 2
            at = batch.column("at").to_numpy()[row] + start - W.buffers(batch.column("bytes"))[1][row]
            of = pa.array(row)
            yield pa.record_batch({
                "id": batch.column("id").take(of), "key": batch.column("key").take(of), "at": pa.array(at),
                "n": pa.array(np.ones(len(row), np.int32)),
                "a": pa.array(hashes(start, start + half).view(np.int64)),
                "b": pa.array(hashes(start + half, start + length).view(np.int64))})

    return run


def _with_keys(rows: DataFrame, keys: list[str], wanted: DataFrame, total: int) -> DataFrame:
    """The rows whose ``keys`` are in ``wanted`` (each key once, with its number ``rows`` of rows).

    Fewer than a thousand keys can each hold more than a thousandth of all rows. They are sent to
    all tasks, so that no task gathers the rows of a frequent key; the others are joined by a shuffle.
    """
    limit = max(FREQUENT, total // 1000)
    hot = F.broadcast(wanted.where(F.col("rows") > limit).select(*keys))
    rest = wanted.where(F.col("rows") <= limit).select(*keys)
    return rows.join(hot, keys, "left_semi").unionByName(rows.join(hot, keys, "left_anti").join(rest, keys, "left_semi"))


def repeated_runs(spark: SparkSession, docs: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """``id, key, at, n``: suffixes ``at`` to ``at + n - 1`` of a text begin strings that occur again."""
    place = ["id", "key", "at", "n"]
    runs = scratch.save(docs.mapInArrow(_runs(length), "id long, key long, at long, n int, anchor long, whole long"))
    total = runs.count()
    texts = scratch.save(runs.groupBy("anchor", "whole").agg(F.count("*").alias("rows"), F.min(F.struct(*place)).alias("one")))
    settled = _with_keys(runs, ["anchor", "whole"], texts.where("rows > 1"), total).select(*place)

    anchors = scratch.save(texts.groupBy("anchor").agg(F.count("*").alias("rows")).where("rows > 1"))
    open_ = _with_keys(texts.select("anchor", "one.*"), ["anchor"], anchors, total)
    by_text = open_.groupBy("id", "key").agg(F.collect_list(F.struct("at", "n", "anchor")).alias("runs"))
    open_ = scratch.save(docs.join(by_text, ["id", "key"]).select("id", "key", "text", "runs").mapInArrow(
        _texts_of_runs(length), "anchor long, id long, key long, at long, n int, bytes binary"))
    # So few anchors can be crowded that all tasks can know them.
    crowded = F.broadcast(anchors.where(F.col("rows") > max(CROWD, total // 100_000)).select("anchor"))
    found = (open_.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_sort(length), "id long, key long, at long, n int"))
    single = scratch.save(open_.join(crowded, "anchor", "left_semi")
                          .mapInArrow(_single_suffixes(length), "id long, key long, at long, n int, a long, b long"))
    twice = single.groupBy("a", "b").agg(F.count("*").alias("rows")).where("rows > 1")
    spread = _with_keys(single, ["a", "b"], twice, total)
    return reduce(DataFrame.unionByName, [settled, found, spread.select(*place)])


def _cut(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            sizes, removed, spans, kept = [], [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                raw = memoryview(text.as_buffer() or b"") if text.is_valid else memoryview(b"")
                start = end = np.zeros(0, np.int64)
                if runs.is_valid:
                    at, n = runs.values.field("at").to_numpy(), runs.values.field("n").to_numpy()
                    order = np.argsort(at)
                    reach = np.maximum.accumulate((at + n + length - 1)[order])
                    new = np.flatnonzero(np.r_[True, at[order][1:] > reach[:-1]])
                    start, end = at[order][new], reach[np.r_[new[1:] - 1, len(at) - 1]]
                sizes.append(len(raw))
                removed.append(int((end - start).sum()))
                spans.append(len(start))
                kept.append(b"".join(raw[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(raw)])))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                                   "kept": pa.array(kept, pa.binary())})

    return run


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every text without its repeated strings.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. Each byte of the UTF-8
    text goes that is part of a string of ``length`` bytes which begins at two places or more,
    in one document or several; all copies go, and strings may overlap. ``n_spans`` counts the
    stretches removed and ``kept`` holds the remaining bytes, which may begin or end
    within a character. A null text counts as empty; shorter texts stay whole. A null ``doc_id``
    is a document like others, and equal rows count as copies of each other. An empty table gives an
    empty result.
    """
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"),
                       F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    found = repeated_runs(spark, docs.select("id", "key", "text"), length, Scratch(spark, "substrings"))
    runs = found.groupBy("id", "key").agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    return docs.join(runs, ["id", "key"], "left").select("doc_id", "text", "runs").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
