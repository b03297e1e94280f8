"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetspark.llm.staging import staged


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """``node``, ``low``: each node's smallest neighbour, itself included.

    The result is dealt out anew, so that a join with it shuffles both sides
    and Spark can split a node with very many links.
    """
    return edges.groupBy("node").agg(F.least("node", F.min("other")).alias("low")).hint("rebalance")


def connected_components(links: DataFrame) -> DataFrame:
    """``id``, ``component``: the smallest id reachable, for every id in ``links`` (``a``, ``b``).

    Alternating star contraction: first every larger neighbour of a node, then
    every smaller one, moves to the node's smallest neighbour. The number of
    links never grows, and chains halve. Each round is written to the shared
    folder. Repeated links, links of a node to itself and null ends are allowed
    and change nothing.
    """
    edges = staged(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            both.join(_smallest_neighbour(both), "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .distinct()
        )
        small = large.join(_smallest_neighbour(large), "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("other")), F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("e")
        )
        edges = staged(small.select("e.*").where("node != other").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("node").alias("id"), F.col("other").alias("component")).unionByName(
                edges.select(F.col("other").alias("id"), F.col("other").alias("component")).distinct()
            )
        before = now
