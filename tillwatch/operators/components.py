"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in path length, the number of edges never grows, and a node's adjacency list is never
collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from tillwatch.operators.joins import salted_join
from tillwatch.sources.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with `group_id`, the smallest id in its component.

    Nodes with no edge to another node are omitted.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    while True:
        edges = checkpoint(edges.filter(col("high") != col("low")).distinct())
        if _is_star_forest(edges):
            break
        edges = _small_star(_large_star(edges))
    return edges.select(
        explode(array("high", "low")).alias("node"), col("low").alias("group_id")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_join(edges, min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    src_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    edges_with_min = salted_join(edges, _find_min_neighbours(edges), "high")
    return edges_with_min.select(src_node.alias("high"), col("lowest").alias("low"))
