"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimacro.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for links (a, b) of numbers.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
    node in reach, until only stars remain.  Rounds grow with the logarithm of the longest
    chain.  Every round is written to the shared folder, so a lost executor repeats one at most.
    """

    def both_ways(pairs: DataFrame) -> DataFrame:
        return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def star(pairs: DataFrame) -> DataFrame:
        """Hangs the neighbours b of each a on the smallest of them and a."""
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        return pairs.join(least, "a").select("a", "b", F.least("a", "m").alias("m"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = staged(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(current)
    while now != before:
        large = star(both_ways(current)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = star(large.where("a <> b").distinct())
        joined = small.select("b", "m").unionByName(small.select(F.col("a").alias("b"), "m"))
        current = staged(joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                         .distinct(), "links")
        before, now = now, state(current)
    leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return leaves.unionByName(roots)
