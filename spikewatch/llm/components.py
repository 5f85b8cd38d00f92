"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.tables import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links each node's larger (or other) neighbours to the smallest node among it and its neighbours."""
    both = links if not large else links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``); a root is its component's smallest node.

    Alternates between hanging every node's larger neighbours and its smaller ones
    under its smallest neighbour, until each component is a star. The number of
    rounds grows with the logarithm of the number of nodes. Each round is written,
    so a lost executor repeats one round at most.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = written(links, "links")
    before = state(links)
    while before[0]:
        links = written(_star(_star(links, large=True), large=False), "links")
        now = state(links)
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root").distinct())
