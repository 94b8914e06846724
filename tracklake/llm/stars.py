"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Both steps only need each node's minimum neighbour, which takes one aggregation and one join.
Adjacency lists are never collected, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, its component's minimum node.

    Root nodes themselves are omitted from the result.
    """
    endpoints = [
        greatest(*edges.columns).alias("high"),
        least(*edges.columns).alias("low"),
    ]
    edges = materialize(
        edges.select(*endpoints).where(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges).toDF("low", "least"), "low", how="left"
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _min_neighbours(edges), "high")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return nodes.where((col("side") == 0) & (col("degree") > 1)).isEmpty()
