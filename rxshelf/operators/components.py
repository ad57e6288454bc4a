"""Connected components using the alternating star algorithm of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshelf.operators.joins import lookup_join
from rxshelf.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by the smallest node id in that component.

    `raw_edges` has two columns of node ids. A component's smallest node gets no row. The number of
    iterations is logarithmic in path length, and adjacency lists are never collected.
    """
    edges = raw_edges.select(
        F.greatest(*raw_edges.columns), F.least(*raw_edges.columns)
    ).toDF("high", "low")
    edges = materialize(edges.where(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _get_parents(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("parent")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _get_parents(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("parent", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _get_parents(edges, "high"), "high")
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(child.alias("high"), F.col("parent").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return nodes.where((F.col("is_child") == 1) & (F.col("n") > 1)).isEmpty()
