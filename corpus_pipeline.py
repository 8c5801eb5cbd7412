"""From raw documents to training tokens: the corpus operators applied one after the other.

Each stage takes ``(spark, docs, folder)``, works on all documents that its predecessor kept
and returns a DataFrame. ``run`` writes every stage's result as Parquet and gives it to the
next one, so a stage that fails can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scenecube.llm import decontaminate, language_id, mixing, near_dedup, queries, token_store
from scenecube.llm.tables import Scratch, load


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language is not clear, and those without a letter."""
    dictionaries = language_id.learn_dictionaries(docs.where(~queries.held_out()))
    return language_id.keep_identified(spark, docs, dictionaries)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(spark, docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold items of the benchmark."""
    return decontaminate.drop_leaks(spark, docs, load(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents so that the sources reach their target weights, in random order."""
    return mixing.mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes token files in the order of the mixture and returns where each document stands in them."""
    return token_store.write_and_read_back(spark, docs, queries.tokenizer_file(), by_id=False)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mixture", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``<folder>/documents.parquet`` and returns the last one's result."""
    scratch = Scratch(spark, "pipeline")
    docs = load(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder))
    return docs
