"""Connected components of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.common import stored


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("low"))


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one link and every link ends at a node without any."""
    several = edges.groupBy("node").count().filter("count > 1")
    inner = edges.select(F.col("other").alias("node")).join(edges, "node", "left_semi")
    return several.isEmpty() and inner.isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id (``component``) of each linked ``node`` that is not itself the smallest.

    ``links`` has two id columns, in any order and direction; nulls and self-links do
    not count. Each contraction halves long chains, hubs are combined before every shuffle, and
    nothing but two counts reaches the driver.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = stored(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(),
                   "links")
    while not _is_settled(edges):
        both = edges.union(edges.select("other", "node"))
        low = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "node"))
        outward = (both.join(low, "node").filter("other > node")
                   .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        outward = stored(outward, "links")
        low = _lowest(outward)
        inward = (outward.join(low, "node").filter("other != low")
                  .select(F.col("other").alias("node"), F.col("low").alias("other")))
        edges = stored(inward.union(low).distinct(), "links")
    return edges.select("node", F.col("other").alias("component"))
