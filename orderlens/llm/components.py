"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored


def _hang_on_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours of every node u to the smallest of them and u; `keep` says which."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("at"), F.least("u", "m").alias("m"))
    return edges.join(least, F.col("u") == F.col("at")).where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph can reach.

    edges has two long columns a and b.  Returns node and component for each
    node with an edge to another one.  Nulls and self-links add nothing.

    Alternates two steps until nothing changes: link larger neighbours to the
    smallest neighbour, then link each node and its smaller neighbours to the
    smallest of them.  The rounds grow with the logarithm of the longest
    chain.  Neighbour lists are never gathered: each step is a minimum per
    node and a join, which splits a node with very many links.
    """
    now = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = mark
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_smallest(both, "v > u").distinct()
        small = _hang_on_smallest(large, "v <> m").unionByName(
            large.groupBy("u").agg(F.min("v").alias("v"))
        )
        now = stored(small.distinct())
