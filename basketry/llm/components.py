"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``root``.

    ``links`` has two columns of comparable nodes; direction and repeats don't matter.
    Each turn hangs every node's larger neighbours, then its smaller ones, under the
    smallest of them, until each component is a star around its root. That takes a
    number of turns that grows with the logarithm of the longest path.
    """
    left, right = (F.col(f"`{c}`") for c in links.columns)
    stars = links.filter(left != right).select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
    stars, before = cut_lineage(stars.distinct()), None
    while (state := _summary(stars)) != before:
        before = state
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("smallest"))
        least = least.select("node", F.least("node", "smallest").alias("smallest"))
        larger = both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("smallest").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("smallest"))
        moved = larger.join(least, "node").filter("root != smallest").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
        stars = cut_lineage(moved.union(least).distinct())
    roots = stars.select(F.col("root").alias("node"), "root").distinct()
    return stars.union(roots)


def _summary(links: DataFrame) -> tuple:
    mark = F.xxhash64("node", "root").cast("decimal(20,0)")
    return tuple(links.agg(F.count("*"), F.sum(mark)).first())
