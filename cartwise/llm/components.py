"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import checkpoint_root


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.join(_lowest_neighbour(both), "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = _lowest_neighbour(edges)
    moved = edges.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return (moved.unionByName(low.select("u", F.col("low").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of the component for every node of ``edges`` that isn't the smallest.

    ``edges`` has two columns of node numbers. Two steps alternate until nothing moves,
    after about as many rounds as the logarithm of the longest path: every node is then
    linked to the smallest of its component. Both use aggregation and joins, so a node with
    very many neighbours is no single task. Returns ``node`` and ``component``.
    """
    checkpoint_root(edges.sparkSession)
    first, second = edges.columns
    edges = edges.select(F.greatest(first, second).cast("long").alias("u"),
                         F.least(first, second).cast("long").alias("v")) \
        .where(F.col("u") != F.col("v")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()
