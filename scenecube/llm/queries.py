"""The corpus operators over whole tables: each function takes ``(spark, folder)``.

``folder`` holds ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecube.llm import (decontaminate, fill_middle, fingerprints, language_id, licenses, lm_score, mixing, near_dedup,
                           repeats, substrings, token_store, url_filter, whitening)
from scenecube.llm.tables import load

#: Rules for hosts (with subdomains) and paths that come before the address model.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of each document, and whether it is the one that stays."""
    return near_dedup.near_duplicates(spark, load(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents written as compressed shards and read back: place, number and checksum."""
    return token_store.write_and_read_back(spark, load(spark, folder, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> F.Column:
    """One document in five teaches nothing, so that accuracy can be measured on it."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labels of those that are not held out."""
    docs = load(spark, folder, "documents")
    dictionaries = language_id.learn_dictionaries(docs.where(~held_out()))
    found = language_id.identify_language(spark, docs, dictionaries)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the rest of the corpus makes each document."""
    return lm_score.backoff_scores(spark, load(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when windows of 20 words that occurred before are removed."""
    return repeats.drop_repeats(spark, load(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or else by the address model."""
    return url_filter.judge_urls(spark, load(spark, folder, "pages"), URL_RULES)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents, with their place."""
    return licenses.find_licenses(spark, load(spark, folder, "documents"))


def edit_resistance(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited form and to the next document."""
    found = fingerprints.compare_with_edits(load(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with its sources at tempered weights, in random order."""
    return mixing.mix_sources(load(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontaminate.find_leaks(spark, load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in their 32 strongest directions, without correlation and at equal scale."""
    found = whitening.whiten(load(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when all strings of 200 bytes that occur twice are removed."""
    return substrings.drop_repeated_strings(spark, load(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """The documents as fill-in-the-middle texts, with checksums of these and of the texts rebuilt from them."""
    found = fill_middle.fill_in_middle(load(spark, folder, "documents"))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
                        F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored(), 256).alias("restored_sha256"))
