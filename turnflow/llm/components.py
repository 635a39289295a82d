"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnflow.llm.common import stored


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """Label every node of ``links`` (a, b: long) with the smallest node it can reach.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are. The number
    of rounds grows with the logarithm of the longest chain, links never
    outnumber the input, and each round is stored in the shared folder. Returns
    node and component for nodes with a link to another node.
    """
    def toward_smallest(pairs: DataFrame, keep) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return pairs.join(least, "a").filter(keep)

    def check(pairs: DataFrame):
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # a > b in every stored link
    pairs = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), f"{work}/links")
    before, turn = check(pairs), 0
    while before[0]:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (toward_smallest(both, "b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(toward_smallest(both, "m < a").select("a", F.col("m").alias("b"))).distinct())
        large = stored(large, f"{work}/large-{turn}")
        small = (toward_smallest(large, "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(large.groupBy("a").agg(F.min("b").alias("b"))).distinct())
        pairs = stored(small, f"{work}/small-{turn}")
        after = check(pairs)
        if after == before:
            break
        before, turn = after, turn + 1
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
