"""Connected components of a link table, by alternating star contractions.

Each round hangs the neighbours of every node on its smallest neighbour:
first the larger neighbours ("large star"), then the smaller ones and the
node itself ("small star").  After a number of rounds that grows with the
logarithm of the longest chain, every node hangs on the smallest node of its
component.  Minima are partial aggregates and the joins are plain
equi-joins, so a node with very many links is split like any skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolytics.storage import staged


def _hang(links: DataFrame, keep: str) -> DataFrame:
    """Every neighbour ``b`` of ``a`` that satisfies ``keep``, linked to the
    smallest of ``a`` and its neighbours."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.withColumn("low", F.least("a", "low"))
    return links.join(lowest, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose two columns hold
    the ends of each link.  The component is the smallest node reachable.

    Nulls link nothing; loops and repeated links are harmless; an empty table
    gives an empty result.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("apart"))
    current = staged(links.where("apart").select("a", "b").distinct(), "links")
    seen = None
    while seen != (summary := _summary(current)):
        seen = summary
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both, "b > a").where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        current = staged(small.where("a <> b").distinct(), "links")
    roots = current.select(F.col("b").alias("a"), "b").distinct()
    return current.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
