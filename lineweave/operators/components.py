"""Connected components of a graph given as an edge table.

The edges are rewritten until every node points straight at the smallest node of its component. A
round has two steps. The first hands every larger neighbour of a node to the node's smallest
neighbour, which halves long chains; the second links a node's smaller neighbours to the smallest of
them. Each step is an aggregate, which combines before its shuffle, and a join, whose skewed
partitions Spark can split, so a node with very many edges does not end up in one task. There is no
round limit: the loop ends when a round changes no edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    """Edge count and order-free checksum, to see whether a round changed anything."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
    return row[0], row[1]


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
    return (both.where(F.col("to") > F.col("node")).join(smallest, "node")
            .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())


def _link_smaller_neighbours(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("to").alias("low"))
    siblings = (edges.join(smallest, "node").where(F.col("to") != F.col("low"))
                .select(F.col("to").alias("node"), F.col("low").alias("to")))
    return siblings.unionByName(smallest.select("node", F.col("low").alias("to"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """`node`, `component` for every node with an edge to another one; `component` is the smallest node reachable.

    `left` and `right` name the columns of `edges` that hold the two ends, of one orderable type.
    Edges with a null end and edges from a node to itself say nothing and are skipped, so a node
    that has no others is not in the result. An empty edge table gives an empty result.
    """
    current = (edges.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
               .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
               .distinct().checkpoint())
    before = _fingerprint(current)
    while before[0]:
        current = _link_smaller_neighbours(_to_smallest_neighbour(current)).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("to").alias("node"), "to").distinct()
    return current.unionByName(roots).select("node", F.col("to").alias("component"))
