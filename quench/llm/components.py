"""Connected components of a graph that may hold a node with a large share of all links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quench.llm.frames import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (u, v) with the least node among itself and its neighbours, stored."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return stored(least.select("u", F.least("u", "m").alias("m")), "least")


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between integers: each node's component, as (node, root), its least node.

    Rounds hang every node's larger neighbours, then its smaller ones, on the
    least of them, until all links lead to a root.  Nodes without a link don't
    appear.  The least nodes are stored before the links are joined with them,
    so that Spark can split the rows of a node with very many links.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    links = stored(links, "links")
    while True:
        # A link (u, v) leads to a root when u has no other link and v none to a smaller node.
        inner = links.groupBy("u").agg(F.count("*").alias("n"))
        inner = inner.where("n > 1").select("u").union(links.select("v").distinct().join(inner, F.col("v") == F.col("u"), "semi"))
        if inner.isEmpty():
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                links.select("v", "v").distinct()
            )
        both = links.union(links.select("v", "u"))
        large = both.join(_to_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.where("u > v").distinct(), "links")
        least = _to_least(large)
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
