"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofeed.session import cut_lineage


def _hang(pairs: DataFrame, to_smallest: DataFrame) -> DataFrame:
    """Replace the first end of each pair by the node it now hangs on."""
    return pairs.join(to_smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component bears its smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones, on
    the smallest node around, until only stars are left. The rounds grow with
    the logarithm of the longest chain. Smallest neighbours are found by partial
    aggregation, so a node with very many links is no task's alone.
    """
    links = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = _hang(both.where("v > u"), smallest).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        links = cut_lineage(_hang(larger, smallest).unionByName(smallest.select("u", F.col("m").alias("v"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first()
        if now == mark:
            break
        mark = now
    tops = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(tops)
