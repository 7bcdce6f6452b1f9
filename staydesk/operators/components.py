"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staydesk.session import cut_lineage


def contract(edges: DataFrame) -> tuple[list[DataFrame], int]:
    """Shrink the graph until no edge is left; return each round's (id, parent) table and the number of rounds.

    In a round, every node's parent is the smallest of itself and its neighbours, and the edges
    are replaced by edges between parents. Only parents live on, so the graph shrinks
    geometrically and a chain of n nodes takes about log(n) rounds.
    """
    parents: list[DataFrame] = []
    left = cut_lineage(edges.select("src", "dst").where("src <> dst").distinct())
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        parent = cut_lineage(both.groupBy(F.col("src").alias("id")).agg(F.least(F.min("dst"), F.col("id")).alias("parent")))
        parents.append(parent)
        of = lambda name, to: parent.select(F.col("id").alias(name), F.col("parent").alias(to))
        moved = left.join(of("src", "a"), "src").join(of("dst", "b"), "dst").where("a <> b")
        left = cut_lineage(moved.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())
    return parents, len(parents)


def edge_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node that an edge to another node touches; component is its smallest id.

    edges: (src, dst), in any direction and repeated at will.
    """
    parents, _ = contract(edges)
    if not parents:
        return edges.select(F.col("src").alias("id"), F.col("src").alias("component")).limit(0)
    found = parents[-1].withColumnRenamed("parent", "component")
    for step in reversed(parents[:-1]):
        above = found.select(F.col("id").alias("parent"), "component")
        found = step.join(above, "parent", "left").select("id", F.coalesce("component", "parent").alias("component"))
    return found


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    nodes: (id); edges: (src, dst). Returns (id, component), a row for each distinct node.
    """
    found = edge_components(edges)
    return nodes.select("id").distinct().join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
