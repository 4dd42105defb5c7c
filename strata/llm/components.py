"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.inputs import stored


def _outward(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node now links to the smallest id around that node."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _inward(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours now link to the smallest of them; links go from larger to smaller."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", "low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: node, component.

    links has two columns of ids, in any order, repeats and self links allowed; ids without a link
    to another one are not returned. Links are rewired towards the smallest id in rounds, whose number grows
    with the logarithm of the longest chain; each round's links are stored.
    """
    a, b = links.columns
    links = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links = stored(links, "links")
    state = None
    while True:
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        # Links that form stars around the smallest ids stay as they are.
        links = stored(_inward(_outward(links)), "links")
