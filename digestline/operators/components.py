"""Connected components of a graph whose edges are rows.

Alternating star steps: a *large* step moves every greater neighbour of a node
to the node's least neighbour, a *small* step does the same for the node and
its lesser neighbours. Each step keeps the components, and the edges shrink to
stars around the least node of each, within a number of rounds that grows with
the logarithm of the longest chain. Minima are taken by partial aggregates and
come back by joins, so a node with very many edges is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digestline.sources.workspace import checkpoint_root


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_step(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least.withColumnRenamed("a", "u"), F.col("a") == F.col("u")).where("b > m").select("b", "m")
    return least.union(moved).toDF("a", "b")


def component_labels(edges: DataFrame) -> DataFrame:
    """The least node of each node's component, for all nodes of ``edges``.

    ``edges`` has two columns of one type that sorts. Returns ``node`` and
    ``component``. Rows with a null, and edges from a node to itself, link
    nothing; a node that only has such rows is left out.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = edges.distinct().checkpoint(), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        edges = _small_step(_large_step(edges).distinct()).distinct().checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
