"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopile.llm.work import Workspace


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour.

    ``edges`` are (high, low) rows with high > low. The smallest neighbour of
    each node is a plain aggregate joined back, so no neighbour list is
    gathered in one place however many neighbours a node has.
    """
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").where("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` holds integer columns ``a`` and ``b``; order, repeats, self
    links and nulls do not matter. Returns ``node`` and ``component`` for
    every node that is linked with another one, the component's own smallest
    node excepted. Each pass is stored, so a lost executor repeats one pass.
    """
    edges = work.store(links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = _state(edges)
    while True:
        after = work.store(_small_star(_large_star(edges)))
        work.drop(edges)
        edges, before, state = after, state, _state(after)
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
