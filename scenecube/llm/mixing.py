"""Mixing sources to target weights by Poisson replication.

A source whose share of the corpus should change gets a repetition rate: its target
share over its present one. Each document is then repeated a Poisson-distributed
number of times with that mean, so the mixture meets its targets in expectation,
no document waits for another, and rates below and above one work alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenecube.llm.tables import Scratch

#: Exponent on a source's size when no weights are given: large sources lose share to small ones.
TEMPERING = 0.7
#: Rates above this are drawn as a sum of several Poisson numbers, each with a short table.
LARGEST_STEP = 8.0
_TABLE = 60


def _uniform(*of: Column) -> Column:
    """A number in (0, 1) that depends on the given values alone."""
    return (F.shiftrightunsigned(F.xxhash64(*of), 12) + 0.5) / float(1 << 52)


def _poisson_table(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... events."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cumulative"))

    def add(so_far: Column, k: Column) -> Column:
        p = so_far["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(
            so_far["cumulative"], F.array(F.element_at(so_far["cumulative"], -1) + p)).alias("cumulative"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_TABLE)), start, add, lambda done: done["cumulative"])


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0) -> DataFrame:
    """``source, n, rate`` for every source: how often a document of it should occur on average.

    ``weights(source, weight)`` are target shares of the documents, in any unit; a source
    without one is left out of the mixture. The result has ``epochs`` times as
    many documents as ``docs``.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("n", F.lit(TEMPERING)))
    else:
        given = weights.select(F.col("source").alias("named"), "weight")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    total = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("n").alias("all_n"))
    return weighted.join(F.broadcast(total)).select(
        "source", "n", (F.col("weight") / F.col("all_weight") * F.col("all_n") * epochs / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """The mixture: rows of ``docs`` repeated at their source's rate, in a random global order.

    Needs ``doc_id`` and ``source``; all columns of ``docs`` are returned, whatever their
    names. A null source is a source of its own. The number of copies depends on seed
    and ``doc_id``, so rows with the same id are repeated equally often, and a rerun
    gives the same rows. An empty table gives an empty result.
    """
    rates = repetition_rates(docs, weights, epochs)
    steps = F.greatest(F.ceil(F.col("rate") / LARGEST_STEP), F.lit(1)).cast("int")
    tables = (rates.select(F.col("source").alias("of"), steps.alias("steps"), (F.col("rate") / steps).alias("mean"))
              .select("of", "steps", _poisson_table(F.col("mean")).alias("cumulative")))
    # Written first, so that Spark knows its size and moves no document to join a small table.
    tables = Scratch(docs.sparkSession, "mixture").save(tables)
    row = docs.select(F.struct("*").alias("doc"))
    drawn = row.join(tables, F.col("doc.source").eqNullSafe(F.col("of")))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("steps")), F.lit(0),
        lambda total, step: total + F.size(F.filter(
            "cumulative", lambda c: c < _uniform(F.lit(seed), F.col("doc.doc_id"), step))))
    order = F.xxhash64(F.lit(seed), F.lit("order"), F.col("doc.doc_id"), F.col("copy"))
    return (drawn.withColumn("copies", copies).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .withColumn("place", order).repartition("place").sortWithinPartitions("place").select("doc.*"))
