"""Language identification by compression: the language whose dictionary packs a text best.

Each language has a Zstandard raw-content dictionary, a stretch of its own text. A
text is compressed with each of them, and the smallest output names the language.
Only letters count, in lower case: digits, symbols and capitals say little about a
language and cost as many bytes in each.
The lead over the second smallest is the score; a narrow one means that the text
fits no language better than another, and the document is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube.llm import words as W
from scenecube.llm.tables import drop_documents

UNKNOWN = "und"
#: The labelled sample: so many documents of each language, and so many characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 96, 1500
#: Texts are packed in blocks, so that the dictionary counts as much at the end of a long one.
BLOCK = 4096
LEVEL = 7
#: Of texts of 100 random words or of shuffled letters, 95 % or so have a smaller lead; of labelled documents
#: that taught nothing, 2 in 1,000 do, and their language was wrong.
LEAST_LEAD = 0.027


def _letters(text: Column) -> Column:
    """The runs of letters in a text, in lower case with a space between; empty if it has none."""
    return F.trim(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}]+", " ")))


def learn_dictionaries(labelled: DataFrame, docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary for each language in ``labelled(text, lang)``, the most frequent language first.

    Rows without a language or a letter teach nothing. The sample is chosen by a
    hash of the text, so it is the same for every partitioning. A text counts once, however often it
    is repeated, so a language of a few repeated texts is learned from all of them.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    counts = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return {}
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 4.0 * docs / n)])
    drawn = (usable.where(draw < share[F.col("lang")])
             .select("lang", draw.alias("draw"), F.substring(_letters(F.col("text")), 1, chars).alias("text")).distinct().collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(drawn):
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(texts[lang][:docs]).encode() for lang in sorted(texts, key=lambda x: (-counts[x], x))}


@lru_cache(maxsize=64)
def _packer(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=False, write_content_size=False,
                                    write_dict_id=False)


def _classify(dictionaries):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = list(dictionaries.value)
        packers = [_packer(dictionaries.value[lang]) for lang in langs]
        for batch in W.slices(batches, "letters"):
            names, leads, rejected = [], [], []
            for text in batch.column("letters"):
                data = text.as_buffer()
                if not data.size or not langs:
                    names.append(UNKNOWN)
                    leads.append(0.0)
                    rejected.append(True)
                    continue
                blocks = [data.slice(at, min(BLOCK, data.size - at)) for at in range(0, data.size, BLOCK)]
                size = np.array([sum(len(p.compress(b)) for b in blocks) for p in packers])
                first, second = (np.partition(size, 1)[:2] if len(size) > 1 else (size[0], data.size + size[0]))
                names.append(langs[int(size.argmin())])
                leads.append(float((second - first) / second))
                # Sizes are whole bytes: a lead that one byte more would make clear is not narrow.
                rejected.append(bool((second - first + 1) / second < LEAST_LEAD))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                   "score": pa.array(leads, pa.float64()), "rejected": pa.array(rejected, pa.bool_())})
        # Workers live on between tasks, also of other jobs.
        _packer.cache_clear()
        del packers
        W.release_memory()

    return run


def identify_language(spark: SparkSession, docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row of ``docs(doc_id, text)``.

    ``lang_pred`` is always the best language, also of a rejected text; it is ``und``
    (score 0, rejected) for a null text, one without a letter, or without any
    dictionary. Of languages that pack a text equally well, as happens for a few short
    words, the first is taken, with score 0. Repeated rows give repeated results.
    """
    return (docs.select("doc_id", _letters(F.col("text")).alias("letters"))
            .mapInArrow(_classify(spark.sparkContext.broadcast(dictionaries)), "doc_id long, lang_pred string, score double, rejected boolean"))


def keep_identified(spark: SparkSession, docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The rows of ``docs`` whose language is clear."""
    return drop_documents(docs, identify_language(spark, docs, dictionaries).where("rejected"))
