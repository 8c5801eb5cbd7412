"""Near-duplicate documents: MinHash bands find them, full shingle sets confirm them.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.75; linked documents form groups, of which the document
with the smallest id stays.

1. Documents with equal sets are one class, so exact copies cost one row each.
2. The minima of 160 universal hashes form 40 bands of four. Two sets at the
   threshold share none of their bands with a probability of 3e-7.
3. Documents of a band bucket are compared by one byte of each minimum. Documents
   that similar pairs connect leave the task as links to the smallest of them, so a
   bucket of ``n`` documents gives at most ``n - 1`` rows for each of its blocks.
4. These links' components are candidate groups. Within them every pair that is
   not connected yet is compared on full sets. The confirmed links leave in the
   same form, and their components are the result.

Buckets and candidate groups above ``BLOCK`` documents are dealt out as pairs of
blocks, so no task holds a whole large group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube.llm import words as W
from scenecube.llm.components import connected_components
from scenecube.llm.tables import Scratch, drop_documents

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 40, 4
BLOCK = 1024
SEGMENT_BITS = 16
#: Estimates lie 4.5 standard deviations (of 160 minima at the threshold) below it.
LEAST_ESTIMATE = 0.6

_K = np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)
_FACTOR, _SHIFT = (W.mix(_K * np.uint64(W._ODD)) | np.uint64(1)).reshape(2, -1)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of every universal hash over every set; sets must not be empty."""
    values = np.concatenate(sets)
    begin = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(_FACTOR)), np.uint64)
    for k, (factor, shift) in enumerate(zip(_FACTOR, _SHIFT)):
        out[:, k] = np.minimum.reduceat(values * factor + shift, begin)
    return W.mix(out)


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches, "text"):
        sets = W.shingle_sets(W.split_words(batch.column("text"), fold=True), SHINGLE)
        some = [s for s in sets if len(s)]
        least = minima(some) if some else np.zeros((0, BANDS * ROWS), np.uint64)
        bands = np.zeros((len(some), BANDS), np.uint64)
        for k in range(ROWS):
            bands = W.mix(bands * W._STEP + least[:, k::ROWS])
        bands = W.mix(bands + np.arange(BANDS, dtype=np.uint64))
        marks = (least & np.uint64(255)).astype(np.uint8)
        place = np.cumsum([len(s) > 0 for s in sets]) - 1
        digest = [(int(s.sum(dtype=np.uint64)), int(W.mix(s).sum(dtype=np.uint64))) for s in sets]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "digest": pa.array([b"%016x%016x" % d for d in digest], pa.binary()),
            "bands": pa.array([bands[p].view(np.int64) if len(s) else [] for s, p in zip(sets, place)],
                              pa.list_(pa.int64())),
            "marks": pa.array([marks[p].tobytes() if len(s) else b"" for s, p in zip(sets, place)], pa.binary()),
        })


class _Forest:
    """Labels of rows; rows that were joined have equal labels."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def join(self, a: int, others: np.ndarray) -> None:
        for b in others.tolist():
            old, new = self.label[b], self.label[a]
            if old != new:
                self.label[self.label == old] = new


def _bucket_labels(marks: np.ndarray) -> np.ndarray:
    """Labels of the rows, equal for those that pairs of high estimated similarity connect."""
    forest = _Forest(len(marks))
    least = LEAST_ESTIMATE + (1 - LEAST_ESTIMATE) / 256
    for a in range(len(marks) - 1):
        rest = a + 1 + np.flatnonzero(forest.label[a + 1:] != forest.label[a])
        if len(rest):
            alike = np.count_nonzero(marks[rest] == marks[a], axis=1)
            forest.join(a, rest[alike >= least * marks.shape[1]])
    return forest.label


def _set_labels(sets: list[np.ndarray]) -> np.ndarray:
    """Labels of the rows, equal for those that pairs at or above the threshold connect."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    width = int(shared.sum()) // 64 + 1
    bits = np.zeros((len(sets), width), np.uint64)
    np.bitwise_or.at(bits.reshape(-1), row * width + column // 64, np.uint64(1) << (column % 64).astype(np.uint64))
    forest = _Forest(len(sets))
    for a in range(len(sets) - 1):
        rest = a + 1 + np.flatnonzero(forest.label[a + 1:] != forest.label[a])
        if len(rest):
            both = np.bitwise_count(bits[rest] & bits[a]).sum(axis=1, dtype=np.int64)
            forest.join(a, rest[100 * both >= PERCENT * (sizes[rest] + sizes[a] - both)])
    return forest.label


def _links_in_groups(payload: str):
    """A function of batches sorted by group that yields the links within each group."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in W.key_groups(batches, ["bucket", "part"]):
            ids = table.column("doc_id").to_numpy()
            bucket, part = (table.column(c).to_numpy() for c in ("bucket", "part"))
            data = table.column(payload).to_pylist()
            cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])) + 1
            found: list[np.ndarray] = []
            for at, upto in zip([0, *cuts], [*cuts, len(ids)]):
                if upto - at > 1:
                    if payload == "marks":
                        rows = np.frombuffer(b"".join(data[at:upto]), np.uint8).reshape(upto - at, -1)
                        label = _bucket_labels(rows)
                    else:
                        label = _set_labels([np.frombuffer(d, np.uint64) for d in data[at:upto]])
                    least = np.full(upto - at, np.iinfo(np.int64).max)
                    np.minimum.at(least, label, ids[at:upto])
                    pairs = np.stack([ids[at:upto], least[label]], 1)
                    found.append(pairs[pairs[:, 0] != pairs[:, 1]])
            pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
            yield pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return run


def _compare(members: DataFrame, payload: str) -> DataFrame:
    """Links between the documents of each bucket: ``members(bucket, size, doc_id, payload)``.

    A bucket above ``BLOCK`` documents is cut into blocks by a hash of the
    document; each pair of blocks is a group of its own.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda b: b != own)
    parts = F.when(blocks == 1, F.array(F.lit(0))).otherwise(
        F.transform(others, lambda b: F.least(b, own) * blocks + F.greatest(b, own)))
    return (members.withColumn("part", F.explode(parts))
            .select("bucket", "part", "doc_id", payload)
            .repartition("bucket", "part").sortWithinPartitions("bucket", "part")
            .mapInArrow(_links_in_groups(payload), "a long, b long").distinct())


def _pack(table: pa.Table) -> pa.Table:
    bits = np.zeros(1 << SEGMENT_BITS, bool)
    bits[table.column("cell").to_numpy() & ((1 << SEGMENT_BITS) - 1)] = True
    return pa.table({"segment": table.column("segment").slice(0, 1), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _cell(bits: int) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - bits).alias("cell")


def _member_bits(spark: SparkSession, members: DataFrame, bits: int):
    """A broadcast bit array in which the cell of every member is set; at most 128 MB."""
    segment = F.shiftright("cell", SEGMENT_BITS).cast("int").alias("segment")
    packed = members.select(_cell(bits)).select("cell", segment).groupBy("segment").applyInArrow(_pack, "segment int, bits binary")
    out = np.zeros((1 << (bits - SEGMENT_BITS), (1 << SEGMENT_BITS) // 8), np.uint8)
    for row in packed.toLocalIterator():
        out[row.segment] = np.frombuffer(row.bits, np.uint8)
    return spark.sparkContext.broadcast(out.reshape(-1))


def _sets_of(members):
    """Full shingle sets of the documents whose cell is set, so that no other text is moved."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            cell = batch.column("cell").to_numpy()
            batch = batch.filter(pa.array((members.value[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)))
            sets = W.shingle_sets(W.split_words(batch.column("text"), fold=True), SHINGLE)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    return run


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; further columns are
    ignored. Words are runs of bytes other than ASCII white space, with A-Z in
    lower case. A text of fewer than five words has its whole sequence as its only
    shingle; a null, empty or blank text has none and is linked with nothing. An
    empty table gives an empty result.
    """
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select("doc_id", "text")
    signed = scratch.save(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, digest binary, bands array<long>, marks binary"))

    copies = scratch.save(signed.where("n_shingles > 0").groupBy("digest", "n_shingles")
                          .agg(F.min("doc_id").alias("model"), F.count("*").alias("n")).where("n > 1").drop("n"))
    members = scratch.save(signed.select("doc_id", "n_shingles", "digest")
                           .join(copies, ["digest", "n_shingles"], "left")
                           .select("doc_id", "n_shingles", F.coalesce("model", "doc_id").alias("model")))

    models = signed.join(members.where("doc_id <> model").select("doc_id"), "doc_id", "left_anti")
    banded = models.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = (banded.groupBy("bucket")
               .agg(F.count("*").alias("size"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("who"))
               .where("size > 1")
               .groupBy("size", "who").agg(F.min("bucket").alias("bucket")))  # the same documents meet once
    met = scratch.save(banded.join(buckets.drop("who"), "bucket"))
    similar = _compare(met.join(signed.select("doc_id", "marks"), "doc_id"), "marks")

    groups = scratch.save(connected_components(similar, scratch).withColumnsRenamed({"node": "doc_id", "component": "bucket"}))
    sizes = groups.groupBy("bucket").agg(F.count("*").alias("size"))
    bits = min(30, max(SEGMENT_BITS, (16 * groups.count()).bit_length()))
    sets = docs.select("doc_id", "text", _cell(bits)).mapInArrow(
        _sets_of(_member_bits(spark, groups, bits)), "doc_id long, shingles binary")
    confirmed = _compare(sets.join(groups.join(sizes, "bucket"), "doc_id"), "shingles")
    linked = connected_components(confirmed, scratch)

    component = F.coalesce("component", "model")
    return (members.join(linked, members.model == linked.node, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: one of each group of near duplicates."""
    return drop_documents(docs, near_duplicates(spark, docs).where("not kept"))
