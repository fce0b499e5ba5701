"""Connected components of links between documents, by rounds of grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialscope.llm.storage import stored


def _least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest v of its u."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")


def _are_stars(edges: DataFrame) -> bool:
    """Whether each u has one v alone, which is no u itself."""
    ends = edges.select("u", F.lit(1).alias("n"), F.lit(False).alias("inner")).union(edges.select("v", F.lit(0), F.lit(True)))
    return ends.groupBy("u").agg(F.sum("n").alias("n"), F.max("inner").alias("inner")).where("n > 1 OR (n = 1 AND inner)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as (id, component).

    ``links`` has two id columns. Every round first links each node's larger neighbours to its smallest one,
    then each node's smaller neighbours; the rounds end when every node is linked to its smallest alone.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges = stored(edges)
    while not _are_stars(edges):
        both = edges.union(edges.select("v", "u"))
        large = _least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        small = _least(large)
        edges = stored(small.select("u", F.col("m").alias("v")).union(small.where("v > m").select("v", "m")).distinct())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
