"""Connected components by contracting a graph until no links are left.

In each round every node joins its smallest neighbour, if that is smaller than itself, and the links are
redrawn between the nodes that remain. The links shrink with every round, so long chains take about as many
rounds as their length has digits. A node with millions of links costs a pre-aggregated ``min``; the joins
on it are split by adaptive execution. Each round's tables are written to the shared checkpoint folder, so
a lost executor repeats one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Per node of ``links``: ``component``, the smallest node that it is connected with, itself included.

    ``links`` pairs nodes of one type in columns ``a`` and ``b``, in either direction. Nulls are left out,
    repeated links are harmless, and a node linked with itself is a component of its own unless other links
    say more. Returns the columns ``node`` and ``component``.
    """
    pairs = materialize(links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna().distinct(), "graph-links")
    labels = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    pairs = pairs.where("a != b")
    while not pairs.isEmpty():
        both = pairs.union(pairs.select("b", "a"))
        parents = materialize(both.groupBy(F.col("a").alias("child")).agg(F.min("b").alias("other")).select(
            "child", F.least("child", "other").alias("parent")), "graph-parents")
        first, second = (parents.select(F.col("child").alias(end), F.col("parent").alias(f"new_{end}")) for end in "ab")
        pairs = materialize(pairs.join(first, "a").join(second, "b").where("new_a != new_b").select(
            F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "graph-links")
        labels = materialize(labels.join(parents, labels.component == parents.child, "left").select(
            "node", F.coalesce("parent", "component").alias("component")), "graph-labels")
    return labels


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Per left node: ``component`` (smallest left id reachable through shared right nodes).

    ``edges`` holds (left, right) pairs without nulls; duplicates are harmless. The left nodes of one right
    node are linked through the smallest of them. Returns columns ``left``, ``component``.
    """
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct()
    links = e.join(e.groupBy("r").agg(F.min("l").alias("first")), "r")
    return connected_components(links, "l", "first").select(F.col("node").alias(left), "component")


def with_component_sizes(labels: DataFrame, node: str, size_col: str) -> DataFrame:
    """Add the number of nodes sharing each node's component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias(size_col))
    return labels.join(sizes, "component").select(node, "component", size_col)
