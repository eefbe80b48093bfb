"""Connected components of a link table, as repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.sources.files import scratch_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (smallest reachable node) for every node of ``links`` (long ``a``, ``b``).

    Alternates large and small stars until every node points at its component's smallest node. Each step
    is two grouped minima and joins, so no component is gathered in a task; steps grow with the logarithm
    of the longest chain. Repeated links, links in both directions and self-links are fine; nodes that
    occur only in a null or self-link get no row. An empty table gives an empty result.
    """
    scratch_root(links.sparkSession)
    edges = _star_edges(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    edges, before = edges.checkpoint(), None
    while (state := _state(edges)) != before and state[0]:
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _star_edges(large).checkpoint()
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        edges.select("b", F.col("b").alias("component")).distinct())


def _star_edges(down: DataFrame) -> DataFrame:
    """Small star: link each node's smaller neighbours, and the node, to the smallest of them."""
    lowest = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(lowest.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
