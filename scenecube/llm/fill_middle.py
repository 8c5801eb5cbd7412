"""Fill-in-the-middle training texts: prefix, middle and suffix in another order.

Both cuts are random counts of units (characters or words). A wavelet matrix over the
character classes of a batch of UTF-8 texts tells how many units begin before any byte:
the ranks of the classes that begin a unit are added up, and bisection on that sum finds
the byte of each cut for all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenecube.llm import words as W

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: Classes of bytes: inside a character, white space, first and further characters of a word.
INSIDE, SPACE, WORD_START, WORD_REST = range(4)
CLASS_BITS = 2
UNITS = {"characters": (SPACE, WORD_START, WORD_REST), "words": (WORD_START,)}


class Ranks:
    """How many bits are set before a place, from packed words and their running counts."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[:(len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self.words = packed.view("<u8")
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def __call__(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Ranks of every code in a sequence of small codes, one bit vector for each bit of the codes."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            bit = (codes >> level & 1).astype(bool)
            self.levels.append((level, Ranks(bit), len(codes) - int(np.count_nonzero(bit))))
            codes = np.concatenate([codes[~bit], codes[bit]])

    def rank(self, code: int, at: np.ndarray) -> np.ndarray:
        """How often ``code`` occurs among the first ``at`` codes."""
        first = np.zeros(1, np.int64)
        for level, ones, zeros in self.levels:
            if code >> level & 1:
                first, at = zeros + ones(first), zeros + ones(at)
            else:
                first, at = first - ones(first), at - ones(at)
        return at - first


def byte_classes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of every byte of texts that lie end to end and begin at ``ends``."""
    white = W.WHITE[data]
    after_white = np.ones(len(data), bool)
    after_white[1:] = white[:-1]
    after_white[ends[:-1][ends[:-1] < len(data)]] = True
    classes = np.where(white, SPACE, np.where(after_white, WORD_START, WORD_REST)).astype(np.uint8)
    classes[(data & 0xC0) == 0x80] = INSIDE
    return classes


class Boundaries:
    """Where units begin in texts that lie end to end."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, unit: str):
        self.matrix = WaveletMatrix(byte_classes(data, ends), CLASS_BITS)
        self.classes = UNITS[unit]
        self.ends = ends

    def before(self, at: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(code, at) for code in self.classes)

    def units(self) -> np.ndarray:
        """How many units each text has."""
        return np.diff(self.before(self.ends))

    def cut_after(self, count: np.ndarray) -> np.ndarray:
        """Per text, the byte at which its first ``count`` units and what follows them end.

        That is where the next unit begins, or the end of the text.
        """
        low, high = self.ends[:-1].copy(), self.ends[1:].copy()
        wanted = self.before(low) + count
        while (open_ := low < high).any():
            middle = (low + high) // 2
            enough = self.before(np.minimum(middle + 1, self.ends[-1])) > wanted
            high = np.where(open_ & enough, middle, high)
            low = np.where(open_ & ~enough, middle + 1, low)
        return low


_RESULT = "doc_id long, n_units long, form string, prefix_units long, middle_units long, output string"


def _rearrange(unit: str, plain_percent: int, suffix_first_percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text"):
            data, ends = W.buffers(batch.column("text"))
            places = Boundaries(data, ends, unit)
            n = places.units()
            draw = [batch.column(f"h{k}").to_numpy() for k in range(1, 5)]
            a, b = draw[0] % (n + 1), draw[1] % (n + 1)
            first, second = np.minimum(a, b), np.maximum(a, b)
            cuts = zip(ends.tolist(), places.cut_after(first).tolist(), places.cut_after(second).tolist(), ends[1:].tolist())
            plain = draw[2] % 100 >= 100 - plain_percent
            suffix_first = draw[3] % 100 < suffix_first_percent
            raw, forms, outputs = data.tobytes(), [], []
            for k, (start, one, two, end) in enumerate(cuts):
                text = raw[start:end]
                if plain[k] or not text or PREFIX in text or SUFFIX in text or MIDDLE in text:
                    forms.append("plain")
                    outputs.append(text)
                    continue
                prefix, middle, suffix = PREFIX + raw[start:one], MIDDLE + raw[one:two], SUFFIX + raw[two:end]
                forms.append("spm" if suffix_first[k] else "psm")
                outputs.append(suffix + prefix + middle if suffix_first[k] else prefix + suffix + middle)
            whole = np.array([f == "plain" for f in forms], bool)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_units": pa.array(n), "form": pa.array(forms, pa.string()),
                "prefix_units": pa.array(first, mask=whole), "middle_units": pa.array(second - first, mask=whole),
                "output": pa.array(outputs, pa.binary()).cast(pa.string())})

    return run


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "characters", plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id, n_units, form, prefix_units, middle_units, output`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. The draws come from
    the SHA-256 of ``<seed>:<doc_id>``, so they do not depend on partitions, and equal rows
    give equal results. A text is cut after two random counts of units (``characters`` or
    ``words``; a word takes the white space after it along). ``form`` is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix first) or ``plain``: the text as it is, for
    ``plain_percent`` of the documents, for empty and null texts, and where the text itself
    holds a marker. A null ``doc_id`` draws like an empty one. Texts of any length are used whole.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *draws)
            .mapInArrow(_rearrange(unit, plain_percent, suffix_first_percent), _RESULT))


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of an output of :func:`fill_in_middle`."""
    part = F.split(output, f"{PREFIX.decode()}|{SUFFIX.decode()}|{MIDDLE.decode()}", -1)
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))
