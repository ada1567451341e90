"""Distributed connected components (Liu and Tarjan 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.operators.skew import salted_join, split_at_random
from trendloom.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``.

    A component is identified by its smallest node id; that root node has no output row. In each
    iteration, every node picks its smallest neighbour as its parent. The parent edge is then
    shortcut to the grandparent, and all other edges are rewired to their endpoints' parents. The
    edge count never grows, and the iteration count is logarithmic in the longest path length.
    """
    edges = materialize(_edges(edge_list, *map(F.col, edge_list.columns)), "edges")
    while True:
        aggregates = F.min("low").alias("parent"), F.count("*").alias("n_rows")
        node_stats = materialize(edges.groupBy("high").agg(*aggregates), "parents")
        parents = node_stats.drop("n_rows")
        joined = salted_join(
            edges, parents.toDF("low", "above_low"), ["low"], ["high"], "left"
        )
        joined = (
            split_at_random(joined, ["high"], ["low"], node_stats)
            .join(parents)
            .merged()
        )

        is_parent_edge = F.col("low") == F.col("parent")
        new_src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        changed = (~is_parent_edge | F.col("above_low").isNotNull()).alias("moved")
        edges = materialize(
            _edges(joined, new_src, F.coalesce("above_low", "low"), changed), "edges"
        )
        if edges.filter("moved").isEmpty():
            return parents.toDF("node", "component")


def _edges(df: DataFrame, src: Column, dst: Column, *extra_cols: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return df.select(*endpoints, *extra_cols).filter(F.col("high") != F.col("low"))
