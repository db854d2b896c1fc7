"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.session import shared_dir


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = edges.distinct().checkpoint()
    mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return edges, tuple(mark)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a bigint, b bigint); root is its component's smallest node.

    Each pass hangs every node's larger neighbours, then its smaller ones, on its
    smallest neighbour, until each component is a star.  That takes a number of
    passes logarithmic in the nodes, each one a grouped minimum and a join, and
    never brings a component together in one task.  An empty table and links
    from a node to itself give no rows.
    """
    shared_dir(links.sparkSession)
    edges, mark = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                       F.least("a", "b").alias("b")))
    while mark[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.where("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(least, "a").where("b <> low")
                   .select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges, new = _stored(smaller.union(least.select("a", F.col("low").alias("b"))))
        if new == mark:
            break
        mark = new
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
