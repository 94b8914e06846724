"""Connected components by randomised contraction.

Each iteration merges nearby nodes in a new random order, until no edges remain. This takes a
logarithmic number of iterations on a shrinking graph, even for a long chain; see Boegeholz, Brand
and Todor, "In-database connected component analysis" (2020). Here "nearby" means connected within
one partition rather than adjacent, which avoids a long tail of iterations once the graph is small.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import materialize

# A task holds at most this many Arrow batches of edges at a time, by default two million edges.
_BATCHES_IN_MEMORY = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component``, ignoring self-loops."""
    edges = _canonicalize_edges(edges)
    labels = edges.toDF("node", "component").limit(0)
    contractions = []
    while not edges.isEmpty():
        contraction = _contract_edges(edges, seed=len(contractions))
        contractions.append(contraction)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, contraction.toDF(endpoint, "into"), endpoint
            ).drop(endpoint)
            edges = edges.withColumnRenamed("into", endpoint)
        edges = _canonicalize_edges(edges)
    for contraction in reversed(contractions):
        labels = lookup_join(
            contraction, labels.toDF("into", "component"), "into", how="left"
        ).select("node", coalesce("component", "into").alias("component"))
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return materialize(
        edges.where(col("a") != col("b")).select(*sorted_endpoints).distinct()
    )


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to ``into``, the lowest-hash node it is connected to within any task."""

    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column).alias(f"{column}_draw")

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run union-find with nodes numbered in hash order, linking higher roots to lower ones.

        This function is nested so it is pickled by value, and executors don't need the package.
        """
        while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
            endpoints = pa.concat_arrays(
                [batch[endpoint] for endpoint in "ab" for batch in chunk]
            )
            hashes = np.concatenate(
                [batch[f"{endpoint}_draw"] for endpoint in "ab" for batch in chunk]
            )
            nodes = endpoints.take(np.argsort(hashes)).unique()
            a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch({"node": nodes, "into": nodes.take(root)})

    local_roots = edges.select("a", "b", hash_node("a"), hash_node("b")).mapInArrow(
        find_local_roots, edges.toDF("node", "into").schema
    )
    return materialize(
        local_roots.groupBy("node").agg(min_by("into", hash_node("into")).alias("into"))
    )
