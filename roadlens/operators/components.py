"""Connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.sources.tables import materialize


def _lowest(links: DataFrame) -> DataFrame:
    """Each node's lowest neighbour, aggregated before the shuffle so that a busy node is no burden."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) of every node with a link; a component is named by its lowest node.

    ``links`` has columns ``a`` and ``b``. Two steps alternate until nothing changes:
    each node hands its higher neighbours to the lowest node it knows, then does the
    same with its lower ones. Every component ends as a star around its lowest node,
    after a number of rounds that grows with the logarithm of its width.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = materialize(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        handed = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _lowest(handed)
        moved = handed.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = low.select("a", F.col("low").alias("b"))
        links = materialize(moved.unionByName(stars).distinct(), "links")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = after
