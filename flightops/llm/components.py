"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is the
    smallest node of its component.

    Alternates two steps that hang every node on the smallest neighbour it
    knows, first among larger nodes, then among smaller ones, until the links
    form stars.  No group of neighbours is ever collected, and each round is
    checkpointed.  Nodes without a partner do not appear.
    """
    pairs = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .distinct().checkpoint())
    before = _signature(pairs)
    while before[0]:
        both = pairs.union(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (both.join(lowest, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
                  .distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        pairs = (larger.join(lowest, "node")
                 .select(F.when(F.col("root") == F.col("low"), F.col("node"))
                         .otherwise(F.col("root")).alias("node"), F.col("low").alias("root"))
                 .union(lowest.select("node", F.col("low").alias("root")))
                 .distinct().checkpoint())
        after = _signature(pairs)
        if after == before:
            break
        before = after
    return pairs
