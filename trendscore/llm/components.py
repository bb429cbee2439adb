"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscore.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is its smallest node.

    Each round links the larger neighbours of every node to the smallest one near it, then
    the smaller ones, until only stars are left.  That takes few rounds, also for long
    chains, and no node's neighbours are ever gathered in one row.
    """
    shared_dir(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(root, "a")
        links = small.select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").union(root.select("a", "root")).distinct().checkpoint()
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = now
