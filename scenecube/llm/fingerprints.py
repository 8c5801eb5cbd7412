"""Document fingerprints from spot signatures: chains of content words behind common words.

Wherever a common word ("the", "und", "de") occurs, it and the next content words form a
signature. Common words lie all over running text and hardly in menus, tables or
boilerplate, so the set of signatures stands for the prose and outlives edits
around it. The fingerprint is this set, written as text.

Two fingerprints are compared by Jaccard similarity. Sets whose sizes differ too much
cannot be similar; partitions by size make use of this.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scenecube.llm import words as W
from scenecube.llm.tables import Scratch

#: Words that begin a chain: the most common ones of English, French, German and Spanish.
COMMON_WORDS = """
a an and are as at be by for from in is it of on or that the this to was were which with
au aux ce dans des du elle en est et il la le les ne par pas pour que qui sur un une
als auf aus bei das dem den der die ein eine für ist mit nicht sich sie sind und von zu
al como con del el es las lo los no para por se sin su una y
""".split()
CHAIN = 2
LEAST_ALIKE = 0.75
#: Documents in a range of ids, and the largest number of ranges.
RANGE_DOCS, MOST_RANGES = 2000, 4096


def _common() -> np.ndarray:
    return np.unique(W.split_words(pa.array(COMMON_WORDS), W.PUNCTUATION).hashes)


def signature_sets(texts: pa.Array) -> list[np.ndarray]:
    """Per text the sorted distinct signatures, as 32-bit hashes.

    A text without a whole chain has the hash of its whole word sequence as its only
    signature, one without words has none.
    """
    words = W.split_words(texts, W.PUNCTUATION, fold=True)
    common = np.isin(words.hashes, _common())
    content = np.flatnonzero(~common)
    anchor = np.flatnonzero(common)
    behind = np.searchsorted(content, anchor)
    whole = behind + CHAIN <= len(content)
    anchor, behind = anchor[whole], behind[whole]
    text = words.text
    last = content[behind + CHAIN - 1]
    whole = text[last] == text[anchor]
    anchor, behind = anchor[whole], behind[whole]
    chain = words.hashes[anchor].copy()
    for k in range(CHAIN):
        chain = W.mix(chain * W._STEP + words.hashes[content[behind + k]])
    chain = (chain >> np.uint64(32)).astype(np.uint32)
    cuts = np.searchsorted(anchor, words.first)
    out = []
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a == b and words.counts[k]:
            own = words.hashes[words.first[k]:words.first[k + 1]]
            out.append((W.sequence_hashes(own, len(own)) >> np.uint64(32)).astype(np.uint32))
        else:
            out.append(np.unique(chain[a:b]))
    return out


def _decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.frombuffer(base64.b64decode(f), np.int32) for f in batch.column("fingerprint").to_pylist()]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "size": pa.array(map(len, sets), pa.int32()),
                               "signatures": pa.array(sets, pa.list_(pa.int32()))})


def _encode(signatures: np.ndarray) -> str:
    return base64.b64encode(signatures.tobytes()).decode()


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two sorted sets; two empty sets are equal."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches, "text"):
        yield pa.record_batch({"doc_id": batch.column("doc_id"),
                               "fingerprint": pa.array(map(_encode, signature_sets(batch.column("text"))), pa.string())})


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` for every row of ``docs(doc_id, text)``.

    Equal texts have equal fingerprints; a null text counts as empty, whose fingerprint is
    the empty string. Words are runs of letters, digits and non-ASCII characters, with A-Z
    in lower case. Repeated rows give repeated results.
    """
    return docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, fingerprint string")


def similar_documents(spark: SparkSession, fingerprints: DataFrame, least: float = LEAST_ALIKE) -> DataFrame:
    """``a, b, likeness``: different fingerprints that are alike, each by its smallest ``doc_id``.

    ``fingerprints`` has ``doc_id, fingerprint``. Sets are partitioned by size, and a set meets
    only partitions whose sizes allow the likeness. Within one, it looks up its rarest
    signatures: two alike sets share at least one of the first
    ``size - ceil(least * size) + 1`` in any common order.
    """
    models = fingerprints.where("fingerprint <> ''").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    sets = Scratch(spark, "fingerprints").save(models.mapInArrow(
        _decoded, "doc_id long, size int, signatures array<int>"))
    growth = -math.log(least)
    level = F.floor(F.log("size") / growth).cast("int")
    each = sets.select("doc_id", "size", level.alias("level"), F.explode("signatures").alias("signature"))
    frequency = each.groupBy("signature").count().where("count > 1")
    order = F.sort_array(F.collect_list(F.struct("count", "signature")))
    prefix = F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
    # Signatures of one document only match nothing, but they take the first places.
    known = each.join(frequency, "signature").groupBy("doc_id", "size", "level").agg(order.alias("known"))
    alone = F.col("size") - F.size("known")
    rare = known.select("doc_id", "size", "level", F.explode(
        F.slice("known", F.lit(1), F.greatest(F.lit(0), prefix - alone).cast("int"))).alias("of")).select(
        "doc_id", "size", "level", "of.signature")
    left = rare.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), "signature",
                       F.explode(F.array(F.col("level"), F.col("level") + 1)).alias("level"))
    right = rare.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), "signature", "level")
    close = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b")))
    pairs = (left.join(right, ["signature", "level"]).where(close & (F.col("size_a") >= least * F.col("size_b")))
             .select("a", "b").distinct())
    of = lambda name: sets.select(F.col("doc_id").alias(name), F.col("signatures").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .select("a", "b", (both / (F.size("set_a") + F.size("set_b") - both)).alias("likeness")).where(F.col("likeness") >= least))


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows ``range, follows, doc_id, text`` in which every document has its successor in its own range.

    Ids are cut into ranges of about equal numbers of documents. The first document of each
    range is also given to the range before it, as the row that follows the last; the
    first of all follows the very last. So each text moves once, and no task sees all.
    """
    n = docs.count()
    ranges = min(MOST_RANGES, n // RANGE_DOCS + 1)
    cuts = docs.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    ranged = Bucketizer(splits=[-math.inf, *sorted({0.0, *cuts}), math.inf], inputCol="doc_id", outputCol="range").transform(
        docs.select("doc_id", "text"))
    heads = ranged.groupBy("range").agg(F.min("doc_id").alias("head"))
    before = F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(Window.partitionBy()))
    heads = heads.select("head", before.alias("before"))
    place = lambda where, follows: F.struct(F.col(where).alias("range"), F.lit(follows).alias("follows"))
    places = F.when(F.col("head").isNull(), F.array(place("range", False))).otherwise(
        F.array(place("range", False), place("before", True)))
    return (ranged.join(F.broadcast(heads), F.col("doc_id") == F.col("head"), "left")
            .select("doc_id", "text", F.explode(places).alias("at")).select("at.*", "doc_id", "text"))


def _edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each text with an edited form of it and with its successor."""
    last = None
    for batch in W.slices(batches, "text", W.SLICE_BYTES // 2):
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        last = batch.slice(batch.num_rows - 1)
        texts = [text or "" for text in rows.column("text").to_pylist()]
        halves = [len(text) // 2 for text in texts]
        edited = [text[:len(text) - half] + after[:half] for text, half, after in zip(texts, halves, texts[1:])]
        own, changed = signature_sets(pa.array(texts, pa.string())), signature_sets(pa.array(edited, pa.string()))
        yield pa.record_batch({
            "doc_id": rows.column("doc_id").combine_chunks().slice(0, len(edited)),
            "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
            "edited": pa.array(edited, pa.string()),
            "fingerprint": pa.array(map(_encode, own[:-1]), pa.string()),
            "edited_fingerprint": pa.array(map(_encode, changed), pa.string()),
            "near_edited": pa.array(map(jaccard, own, changed), pa.float64()),
            "near_next": pa.array(map(jaccard, own, own[1:]), pa.float64()),
        }).filter(pc.invert(rows.column("follows").combine_chunks().slice(0, len(edited))))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How far fingerprints withstand an edit: ``doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited, near_next``, a row for every document.

    The edit replaces the second half of a text, ``floor(n_chars / 2)`` code points, by as
    many from the start of the next document in order of ``doc_id`` (the first one after
    the last), or by all of it if it is shorter. ``near_edited`` and ``near_next`` are the
    likeness of the document to its edited form and to the next document. Of rows with
    the same id, the next one is the one with the greater text. Null texts count as empty.
    """
    return (_with_next(docs).repartition("range").sortWithinPartitions("range", "follows", "doc_id", "text")
            .mapInArrow(_edits, "doc_id long, n_chars long, edited string, fingerprint string, "
                                "edited_fingerprint string, near_edited double, near_next double"))
