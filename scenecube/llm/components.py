"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenecube.llm.tables import Scratch


def _linked_to_least(links: DataFrame) -> DataFrame:
    """Every link ``(u, v)`` with ``least``, the smallest of ``u`` and all its partners."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least, "u").withColumn("least", F.least("u", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _linked_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the smallest of these."""
    tied = _linked_to_least(edges)
    return (tied.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
            .where("u <> v").distinct())


def _unsettled(links: DataFrame) -> DataFrame:
    """Nodes tied to several others, or tied to one while others are tied to them."""
    ends = links.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    return ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down")).where("up + down > 1 and up > 0")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` of every node in ``edges(a, b)``; a component is named by its smallest node.

    Each round's links are written and read back, so that a round never repeats
    the ones before. Stops when every node is tied to its component's smallest node
    alone, which may hold from the start. No row for a node without links.
    """
    links = scratch.save(edges.where("a <> b")
                         .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _unsettled(links).isEmpty():
        after = scratch.save(_small_star(_large_star(links)))
        scratch.drop(links)
        links = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
