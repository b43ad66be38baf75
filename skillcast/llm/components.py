"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillcast.session import cut_lineage


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """Label every id that has a link with the smallest id it can reach.

    ``links`` has integer columns ``a`` and ``b``; either direction, repeats and
    self-links are fine.  Returns ``id`` and ``component``.  Each round points
    ids at the smallest id near them (alternating large and small stars), which
    takes about as many rounds as the logarithm of a component's length.  A hub
    is reduced to one minimum before any join.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = cut_lineage(links.filter("a <> b").distinct())
    while True:
        both = links.union(links.select("b", "a"))
        nearest = _smallest_neighbour(both).withColumn("m", F.least("a", "m"))
        large = both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = cut_lineage(large.filter("a <> b").distinct())
        nearest = _smallest_neighbour(large)
        small = (
            large.join(nearest, "a")
            .filter("b <> m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(nearest.select("a", "m"))
        )
        following = cut_lineage(small.distinct())
        # Stars: every id points at a root that points nowhere, and nothing has moved.
        if following.count() == links.count() and following.exceptAll(links).isEmpty():
            break
        links = following
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
