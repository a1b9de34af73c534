"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import ensure_checkpoint_dir


def _point_to_least(links: DataFrame) -> DataFrame:
    """Join `node` and its `other`s to the least `other` of the node; links are (node, other) with other < node."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    moved = links.join(least, "node").where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(least.toDF("node", "other")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that a path of links reaches.

    Takes links as two columns of longs (any names, either direction, repeats and
    self-links allowed) and returns (node, component), without nodes that have no link
    to another one.

    Every step links the larger neighbours of a node to its least neighbour and then
    the smaller ones, which turns each component into a star within a few steps.  Each
    step is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    links = links.checkpoint()
    while True:
        both = links.union(links.select("other", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = links.select(F.col("other").alias("node"), F.col("node").alias("other")).join(least, "node")
        larger = larger.select(F.col("other").alias("node"), F.col("least").alias("other"))
        own = least.where("least < node").toDF("node", "other")
        after = _point_to_least(larger.union(own).distinct()).checkpoint()
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            return after.toDF("node", "component")
        links = after
