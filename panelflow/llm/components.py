"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.store import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """For each ``a``, its smallest neighbour or itself, beside each of its neighbours ``b``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(smallest, "a")


def components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (``a``, ``b``: comparable ids) with their component's smallest.

    Returns ``node`` and ``root`` for every node of a link that is not its component's
    smallest.  Links may repeat, run either way or lead to themselves.  Each round hangs
    neighbours on smaller nodes, through aggregates and joins only, so a node with very many
    links is never gathered in one task; the rounds end when nothing moves.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    sign = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = _to_smallest(large)
        small = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(near.select("a", F.col("m").alias("b")))
        edges = saved(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == sign:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        sign = now
