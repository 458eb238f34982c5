"""Connected components of a graph that only the cluster can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph by the smallest node they reach.

    ``links`` has the columns ``a`` and ``b`` (any one orderable type); null
    ends and links of a node with itself are ignored. Returns ``node`` and
    ``root``, one row per node that isn't its own root; an empty graph gives
    no rows.

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then does the same for the smaller ones (large star and small
    star), until the edges no longer change. The rounds needed grow with the
    logarithm of the longest path. Only minima are gathered per node, so a
    node with very many links stays cheap.
    """
    edges = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct(), "links")
    before = _state(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        now = _state(edges)
        if now == before:
            break
        before = now
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    return (both.join(least, "node").where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = (edges.join(least, "node").where(F.col("root") != F.col("least"))
             .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum of them."""
    return tuple(edges.agg(
        F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
