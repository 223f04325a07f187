"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a``, ``b``, long).

    ``root`` is the smallest node reachable.  Nodes without links do not
    appear.  Two steps alternate until nothing changes: every node hands its
    larger neighbours, then its smaller ones, over to the smallest neighbour
    it knows.  Trees flatten to stars in a number of rounds that grows with
    the logarithm of the graph.  Each round is a written table, so a lost
    executor costs one round at most.  A node with very many neighbours is an
    ordinary skewed join key here, which adaptive execution splits; the
    minimum over its neighbours is combined before the exchange.
    """
    edges = written(_down(links.where("a <> b")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        edges = written(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _down(edges: DataFrame) -> DataFrame:
    """Every edge from its larger node ``a`` to its smaller one ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _state(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 20))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    joined = edges.join(lowest, "a")
    moved = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
    return joined.select(moved.alias("a"), F.col("low").alias("b")).distinct()
