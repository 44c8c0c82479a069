"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges``.

    ``edges`` has long columns ``a`` and ``b``.  Alternates two steps (Kiveris
    et al., 2014) that hang neighbours under the smallest one near them, until
    every component is a star; the number of rounds grows with the logarithm
    of the size.  No component is ever gathered in one place.
    """

    def stars(links: DataFrame, large: bool) -> DataFrame:
        """Links (a, b) with b < a, from every node's neighbours to the smallest of them."""
        if large:
            links = links.union(links.select("b", "a"))
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        least = least.withColumn("m", F.least("a", "m"))
        joined = links.join(least, "a")
        if large:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        hung = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return hung.union(least.select("a", F.col("m").alias("b"))).distinct()

    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = checkpointed(links), None
    while True:
        sum_now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sum_now == seen or not sum_now[0]:
            break
        seen = sum_now
        links = checkpointed(stars(stars(links, True), False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
