"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cumulus.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, bigint); the
    component is its smallest node.

    Alternates large-star and small-star steps: each node hands its smallest neighbour to the other
    ones, until the links form stars.  Smallest neighbours are found with map-side partial minima,
    so a hub with very many links costs no single task; each round's links are written to the shared
    checkpoint folder and only a count of nodes not yet in a star reaches the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = cut_lineage(links, "links")
    while _unsettled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = cut_lineage(small.where("a <> b").distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _unsettled(links: DataFrame) -> int:
    """Nodes that hang on several smaller ones, or on one that hangs on another itself; without any,
    each link leads from a node straight to the smallest of its component."""
    end = lambda node, up: F.struct(F.col(node).alias("node"), F.lit(up).alias("up"), F.lit(1 - up).alias("down"))
    ends = links.select(F.explode(F.array(end("a", 1), end("b", 0))).alias("x"))
    nodes = ends.groupBy("x.node").agg(F.sum("x.up").alias("up"), F.max("x.down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").count()
