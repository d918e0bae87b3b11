"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skirmish.session import checkpoint_dir

TASK_EDGES = 1 << 16  # few edges are left to few tasks, as every task writes files of its own
HUB_SHARE = 1000  # a node with more than one in so many of all edges is a hub; there are at most twice as many hubs


def _with_least(edges: DataFrame, total: int) -> DataFrame:
    """Add to every edge ``m``, the smallest ``b`` of its ``a``.

    The edges of a hub would all meet in one task. So the few hubs go to the edges instead.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    hubs = F.broadcast(least.where(F.col("n") > max(total // HUB_SHARE, HUB_SHARE)).drop("n"))
    others = edges.join(hubs.select("a"), "a", "left_anti").join(least.drop("n"), "a")
    return edges.join(hubs, "a").unionByName(others)


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = _with_least(both, total).where("b > a")
    return near.select(F.col("b").alias("a"), F.least("m", "a").alias("b")).coalesce(total // TASK_EDGES + 1).distinct()


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    near = _with_least(edges, total)
    return near.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).coalesce(total // TASK_EDGES + 1).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns ``a`` and ``b``) with its smallest reachable node.

    Returns ``node`` and ``root``, roots included. Edges are turned into stars by rounds of
    joins whose number grows with the logarithm of the longest path; each round is
    checkpointed. Loops are ignored, and an empty table gives an empty result.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        edges = edges.checkpoint()
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before or not now[0]:
            break
        edges = edges.coalesce(now[0] // TASK_EDGES + 1)
        before, edges = now, _small_star(_large_star(edges, now[0]), now[0])
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
