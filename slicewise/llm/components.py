"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest id reachable) for each id in ``links``.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and loops do not matter. Each
    step hangs the neighbours of every id onto their smallest neighbour, first the larger ones,
    then the smaller ones, which at least halves the depth of long chains. Only minima are
    computed per id, so an id with very many links gathers nothing. Every step is checkpointed.
    An empty table gives an empty result.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = small.where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
