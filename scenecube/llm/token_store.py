"""Token files: documents as token ids in grammar-compressed shards.

A shard holds consecutive documents, in order of ``doc_id`` or as they come. Its ids are compressed by Re-Pair:
frequent pairs of neighbouring symbols are replaced by new symbols, again and again,
until no pair is frequent. Symbols fit two bytes, and pairs never cross the end of
a document. The shard keeps the rules and the number of ids that each symbol
stands for, so any range of ids is decoded without the rest.

One Parquet row per shard: ``part, number`` (its place: the task that wrote it and its number there),
``n_docs, n_tokens, doc_ids`` (int64), ``doc_tokens``
(uint32, ids of each document), ``rules`` (uint16 pairs, the first one for symbol
``ID_LIMIT``), ``lengths`` (uint32, ids behind each rule) and ``symbols`` (uint16).
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scenecube.llm import words as W
from scenecube.llm.tables import Scratch

END = 0
#: Ids of the tokenizer are below this; rules take the two-byte symbols from here on.
ID_LIMIT = 50_304
SYMBOLS = 1 << 16
SHARD_TOKENS = 2_000_000
#: A pair is frequent when it makes up this share of a shard's ids.
FREQUENT = 1 / 20_000
_SLOTS = 1 << 18
#: Slots of the table of encoded pieces (a power of two), and the most ids of a piece in it.
PIECES = 1 << 20
PIECE_IDS = 8
_ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_MARKS = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])

_SHARDS = ("part int, number int, n_docs int, n_tokens long, doc_ids binary, doc_tokens binary, rules binary, "
           "lengths binary, symbols binary")


class Encoder:
    """Token ids of many texts, encoding frequent pieces of text once.

    The tokenizer never joins what stands before a white space with what follows, nor a letter
    or digit with the punctuation after it, so a text is cut there, but not within special tokens,
    and the ids of its pieces in order are those of the text. Each piece has one slot in a table of fixed size, where the
    latest piece stays; pieces of many ids are encoded anew each time.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        if self.tokenizer.get_vocab_size() > ID_LIMIT:
            raise ValueError(f"the tokenizer has more than {ID_LIMIT} ids")
        self.hashes = np.zeros(PIECES, np.uint64)
        self.counts = np.zeros(PIECES, np.uint8)
        self.ids = np.zeros((PIECES, PIECE_IDS), np.uint16)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and how many each text has."""
        data, ends = W.buffers(texts)
        if not len(data):
            return np.zeros(0, np.uint16), np.zeros(len(texts), np.int64)
        raw = data.tobytes()
        start = _pieces(data, ends, [(m.start(), m.end()) for token in self.special for m in re.finditer(re.escape(token), raw)])
        end = np.r_[start[1:], len(data)]
        hashes = W.word_hashes(data, start, end)
        slot = (hashes & np.uint64(PIECES - 1)).astype(np.int64)
        known = (self.hashes[slot] == hashes) & (self.counts[slot] > 0)
        count = self.counts[slot].astype(np.int64)

        new, at, place = np.unique(hashes[~known], return_index=True, return_inverse=True)
        at = np.flatnonzero(~known)[at]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(
            [raw[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist())], add_special_tokens=False)]
        new_count = np.fromiter(map(len, found), np.int64, len(found))
        new_first = np.cumsum(new_count) - new_count
        new_ids = np.fromiter(chain.from_iterable(found), np.uint16, int(new_count.sum()))
        count[~known] = new_count[place]

        total = np.r_[0, np.cumsum(count)]
        ids = np.empty(total[-1], np.uint16)
        ids[W.ragged(total[:-1][known], count[known])] = self.ids.reshape(-1)[W.ragged(slot[known] * PIECE_IDS, count[known])]
        ids[W.ragged(total[:-1][~known], count[~known])] = new_ids[W.ragged(new_first[place], count[~known])]

        short = np.flatnonzero(new_count <= PIECE_IDS)
        slot, one = np.unique(slot[at[short]], return_index=True)
        short = short[one]
        self.hashes[slot], self.counts[slot] = new[short], new_count[short]
        self.ids.reshape(-1)[W.ragged(slot * PIECE_IDS, new_count[short])] = new_ids[W.ragged(new_first[short], new_count[short])]
        return ids, np.diff(total[np.searchsorted(start, ends)])


def _pieces(data: np.ndarray, ends: np.ndarray, whole: list[tuple[int, int]]) -> np.ndarray:
    """Where the pieces begin that the tokenizer treats apart; none begins within the ranges ``whole``."""
    before = [np.concatenate([np.zeros(k, np.uint8), data[:-k]])[:len(data)] for k in (1, 2, 3)]
    late = before[0] >= 0x80
    # What precedes a white space must not be one itself, in any script.
    solid = ((before[0] > 0x20) & ~late | late & (before[1] >= 0xC3) & (before[1] <= 0xDF)
             | late & (before[1] >= 0x80) & (before[1] < 0xC0) & (before[2] >= 0xE4) & (before[2] <= 0xED))
    cut = W.WHITE[data] & solid
    # Latin-1 letters are 0xC3 and a second byte, but for the signs of multiplication and division.
    letter = _ALPHANUMERIC[before[0]] | (before[1] == 0xC3) & late & (before[0] != 0x97) & (before[0] != 0xB7)
    begins = cut | letter & _MARKS[data]
    # A single line feed stands apart from the word after it.
    begins[1:] |= cut[:-1] & (data[:-1] == 10) & (_ALPHANUMERIC[data[1:]] | (data[1:] == 0xC3))
    for a, b in whole:
        begins[a + 1:b] = False
    begins[ends[:-1][np.diff(ends) > 0]] = True
    return np.flatnonzero(begins)


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


def _choose(codes: np.ndarray, least: int, room: int) -> np.ndarray:
    """Frequent pairs that can be replaced at once: no symbol ends one and begins another."""
    codes = np.sort(codes)
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    count = np.diff(np.r_[first, len(codes)])
    often = np.flatnonzero(count >= least)
    often = often[np.argsort(-count[often], kind="stable")]
    role = np.zeros(SYMBOLS, np.int8)
    slots: set[int] = set()
    chosen = []
    for code in codes[first[often]].tolist():
        a, b = code >> 16, code & 0xFFFF
        slot = _slot(code)
        if len(chosen) < room and slot not in slots and (role[a] in (0, 1) and role[b] in (0, 2) if a != b else not role[a]):
            role[a], role[b] = (1, 2) if a != b else (3, 3)
            slots.add(slot)
            chosen.append(code)
    return np.array(chosen, np.uint32)


def _slot(code):
    return (code ^ (code >> 13)) & (_SLOTS - 1)


def compress(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rules (pairs of symbols) and the remaining symbols of documents with ``counts`` ids each."""
    symbols = ids.astype(np.uint16)
    last = np.zeros(len(ids), bool)
    last[np.cumsum(counts) - 1] = True
    least = max(4, int(len(ids) * FREQUENT))
    rules: list[np.ndarray] = []
    used = ID_LIMIT
    while used < SYMBOLS and len(symbols) > 1:
        codes = symbols[:-1].astype(np.uint32) << np.uint32(16) | symbols[1:]
        inner = ~last[:-1]
        chosen = _choose(codes[inner], least, SYMBOLS - used)
        if not len(chosen):
            break
        begins, ends, named = np.zeros(SYMBOLS, bool), np.zeros(SYMBOLS, bool), np.zeros(_SLOTS, np.uint16)
        table = np.zeros(_SLOTS, np.uint32)
        begins[chosen >> np.uint32(16)] = ends[chosen & np.uint32(0xFFFF)] = True
        slot = _slot(chosen)
        table[slot], named[slot] = chosen, np.arange(used, used + len(chosen))
        at = np.flatnonzero(begins[symbols[:-1]] & ends[symbols[1:]] & inner)
        slot = _slot(codes[at])
        at = at[(table[slot] == codes[at]) & (named[slot] > 0)]
        twin = symbols[at] == symbols[at + 1]
        if twin.any():  # in a run of one symbol, every other pair is taken
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
            at = at[~twin | ((at - np.repeat(at[run], np.diff(np.r_[run, len(at)]))) % 2 == 0)]
        symbols[at] = named[_slot(codes[at])]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], 1).astype(np.uint16))
        used += len(chosen)
    return np.concatenate(rules) if rules else np.zeros((0, 2), np.uint16), symbols


def _expansions(rules: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids behind every symbol, end to end, and where those of each symbol begin."""
    single = np.arange(ID_LIMIT, dtype=np.uint16)
    made: list[np.ndarray] = []
    of = lambda symbol: single[symbol:symbol + 1] if symbol < ID_LIMIT else made[symbol - ID_LIMIT]
    for a, b in rules.tolist():
        made.append(np.concatenate([of(a), of(b)]))
    return np.concatenate([single, *made]), np.concatenate([np.arange(ID_LIMIT), ID_LIMIT + np.cumsum([0, *map(len, made)])])


def rule_lengths(rules: np.ndarray) -> np.ndarray:
    length = np.ones(ID_LIMIT + len(rules), np.uint32)
    for k, (a, b) in enumerate(rules.tolist()):
        length[ID_LIMIT + k] = length[a] + length[b]
    return length[ID_LIMIT:]


def read_ids(shard, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop - 1`` of a shard row; only the symbols behind them are expanded."""
    rules = np.frombuffer(shard["rules"], np.uint16).reshape(-1, 2)
    symbols = np.frombuffer(shard["symbols"], np.uint16)
    length = np.concatenate([np.ones(ID_LIMIT, np.int64), np.frombuffer(shard["lengths"], np.uint32)])
    ends = np.cumsum(length[symbols])
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
    symbols = symbols[a:b]
    ids, first = _expansions(rules)
    found = ids[W.ragged(first[symbols], length[symbols])]
    skipped = int(ends[a - 1]) if a else 0
    return found[start - skipped:stop - skipped]


def _shards(tokenizer_file: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        part, numbers = TaskContext.get().partitionId(), count()

        def shard() -> pa.RecordBatch:
            docs, counts, ids = map(np.concatenate, zip(*held))
            held.clear()
            rules, symbols = compress(ids, counts)
            row = {"part": part, "number": next(numbers), "n_docs": len(docs), "n_tokens": len(ids), "doc_ids": docs.tobytes(),
                   "doc_tokens": counts.astype(np.uint32).tobytes(), "rules": rules.tobytes(),
                   "lengths": rule_lengths(rules).tobytes(), "symbols": symbols.tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("number", pa.int32()), ("n_docs", pa.int32()), ("n_tokens", pa.int64()),
                *((name, pa.binary()) for name in ("doc_ids", "doc_tokens", "rules", "lengths", "symbols"))]))

        for batch in W.slices(batches, "text"):
            ids, counts = encoder.encode(batch.column("text"))
            held.append((batch.column("doc_id").to_numpy(), counts + 1, np.insert(ids, np.cumsum(counts), END)))
            if sum(len(h[2]) for h in held) >= SHARD_TOKENS:
                yield shard()
        if held:
            yield shard()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, by_id: bool = True) -> None:
    """Writes ``docs(doc_id, text)`` as shards to the new folder ``path``.

    Each document ends with id 0; a null text counts as empty and has this id alone. A special
    token that stands in a text gets its own id. With ``by_id`` documents are in order of ``doc_id``, and
    rows with the same one stand side by side; a null one counts as 0. Otherwise they keep the order of their files,
    as a shuffled corpus should. Repeated rows are stored each time. ``tokenizer_file`` must be readable on
    every executor.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), "text")
    if by_id:
        docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    else:  # dealt out anew, so that no task has more text than others
        docs = docs.withColumn("place", F.monotonically_increasing_id())
        docs = docs.repartitionByRange("place").sortWithinPartitions("place").select("doc_id", "text")
    (docs.mapInArrow(_shards(tokenizer_file), _SHARDS).write.parquet(path))


def _summary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            ids = read_ids(shard).astype("<u4")
            counts = np.frombuffer(shard["doc_tokens"], np.uint32).astype(np.int64)
            ends = np.cumsum(counts)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist())]
            yield pa.record_batch({"doc_id": pa.array(np.frombuffer(shard["doc_ids"], np.int64)),
                                   "start": pa.array(shard["before"] + ends - counts), "n_tokens": pa.array(counts),
                                   "ids_crc32": pa.array(crc, pa.int64())})


def summarise(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from the ids in the shards below ``path``.

    ``start`` counts the ids of all documents before it; the checksum is over the ids as
    little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    before = shards.select("part", "number", (F.sum("n_tokens").over(Window.orderBy("part", "number")) - F.col("n_tokens"))
                           .alias("before"))
    return (shards.join(before, ["part", "number"])
            .select("before", "doc_ids", "doc_tokens", "rules", "lengths", "symbols")
            .mapInArrow(_summary, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def write_and_read_back(spark: SparkSession, docs: DataFrame, tokenizer_file: str, by_id: bool = True) -> DataFrame:
    """Writes token files to a new folder below the shared one and summarises what they hold."""
    path = f"{Scratch(spark, 'tokens').folder}/shards"
    write_tokens(docs, path, tokenizer_file, by_id)
    return summarise(spark, path)
