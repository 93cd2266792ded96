"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.scratch import ScratchDirectory

_EDGES_PER_TASK = 2_000_000


def connected_components(edge_list: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each ``id`` in a two-column edge list to ``component``, the smallest ID it can reach.

    The smallest ID of each component has no output row. Duplicate edges and self-loops are ignored.

    In each iteration, a node takes its smallest neighbour as its parent. The edge to that parent is
    shortcut to the grandparent, and every other edge is moved to the parents of its endpoints
    (based on Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components").
    Path lengths halve and the edge count never grows. Adjacency lists are never collected: minima
    are partially aggregated before the shuffle, and joins run on materialised tables so that
    adaptive query execution can split skewed keys.
    """
    raw_edges = edge_list.toDF("one", "other").filter("one != other")
    edges = scratch.stage(
        raw_edges.select(*_orient_edge(raw_edges["one"], raw_edges["other"]))
    )
    parallelism = edge_list.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, edges.count() // _EDGES_PER_TASK)
    while True:
        min_neighbours = edges.groupBy("id").agg(F.min("component").alias("parent"))
        parents = scratch.stage(min_neighbours.coalesce(n_partitions))
        edges = scratch.stage(_contract_edges(edges, parents).coalesce(n_partitions))
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    is_parent_edge = F.col("component") == F.col("parent")
    src = F.when(is_parent_edge, F.col("id")).otherwise(F.col("parent"))
    dst = F.coalesce("next_parent", "component")
    moved = ~is_parent_edge | F.col("next_parent").isNotNull()
    return (
        edges.join(parents, "id")
        .join(parents.toDF("component", "next_parent"), "component", "left")
        .filter(src != dst)
        .select(*_orient_edge(src, dst), moved.alias("moved"))
        .groupBy("id", "component")
        .agg(F.max("moved").alias("moved"))
    )


def _orient_edge(src: Column, dst: Column) -> tuple[Column, Column]:
    return F.greatest(src, dst).alias("id"), F.least(src, dst).alias("component")
