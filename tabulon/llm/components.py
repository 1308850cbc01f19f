"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.common import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, pairs of nodes, that has an edge to another node.

    ``component`` is the smallest node reachable. Rows that repeat an edge, loops and
    edges with a null end change nothing; an empty edge table gives an empty result.

    Alternates two steps until the edges no longer change. First each node links its
    larger neighbours to its smallest one, then its smaller neighbours and itself. Both
    replace edges one for one, so the table never grows and a hub's neighbours are only
    ever aggregated, not gathered. Every round is checkpointed.
    """
    edges = edges.toDF("a", "b")
    links = checkpointed(
        edges.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()
    )
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if found == state or not found[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        state = found
        both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).union(links.select("high", "low"))
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        linked = (
            both.where("other > node")
            .join(smallest, "node")
            .select(F.least("least", "node").alias("low"), F.col("other").alias("high"))
            .distinct()
        )
        smallest = linked.groupBy("high").agg(F.min("low").alias("least"))
        pairs = linked.join(smallest, "high").where("low <> least").select(F.col("least"), F.col("low"))
        links = checkpointed(
            pairs.union(smallest.select("least", "high")).distinct().toDF("low", "high")
        )
