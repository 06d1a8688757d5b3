"""Connected components of a large graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from nilometer.llm.tables import stored


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of a set of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as (node, root).

    ``links`` has bigint columns a and b. Each round hangs the neighbours of every node on
    the smallest of them, first the larger neighbours, then the smaller ones, until only
    stars are left. The number of rounds grows with the logarithm of the graph's width.
    Minima are combined before each shuffle, so a node with very many links is no burden.
    A node that roots a component points to itself.
    """
    def hung(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return pairs.join(least, "a")

    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct(), "links")
    before, state = None, _state(now)
    while state != before:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (hung(both).where("b > a and b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        down = hung(large)
        small = (down.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(down.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        now = stored(small, "links")
        before, state = state, _state(now)
    return (now.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
