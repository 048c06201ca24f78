"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.tables import settle


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of links (a, b: bigint), its component's smallest node: node, root.

    Large-star and small-star steps alternate until nothing changes. Each step hands a node's
    neighbours on to the smallest of them, so components of any shape become stars in a number
    of steps that grows with the logarithm of their size. A node's neighbours are never gathered:
    steps take minima, which combine before the shuffle, and joins, whose hot keys Spark splits.
    Nodes without a link to another node are left out, and so are links with a null end.
    """
    links = links.select("a", "b").where("a <> b")
    links = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("a", "least").alias("root"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        nearest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(nearest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = settle(small.union(nearest).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = now
