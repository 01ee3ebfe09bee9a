"""Connected components of a graph given by its links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loadlens.session import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Each node beside the least of its neighbours and itself."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Two steps
    alternate until nothing changes: every node hands its larger neighbours to
    its least one, then its smaller neighbours likewise. Both keep what is
    connected, and links turn into stars around the roots in a few rounds,
    also along chains. Neighbours are never gathered into one row, so a node
    may have any number of them.
    """
    links = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_to_least(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.col("least").alias("b")).distinct())
        links = stored(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
