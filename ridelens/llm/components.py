"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.sources.storage import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of each linked node: (node, component).

    `links` has columns `a` and `b`, in any order and with any repeats. Links are moved
    towards the smallest node they reach until every component is a star around it. Each
    turn is two aggregations with map-side minima, so a node with very many
    links is no burden, and is cut from its lineage by a checkpoint.
    """
    work_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(least, "a")
        links = moved.select("a", F.col("low").alias("b")).union(moved.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = links.distinct().checkpoint()
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
