"""Co-occurrence graphs, where two nodes are neighbours if they share a group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tracklake.operators.components import connected_components
from tracklake.operators.joins import block_join, lookup_join
from tracklake.sources.scratch import materialize

# Groups up to this size are cheapest to store as edges. Larger ones use membership classes.
_MAX_EXPANDED_GROUP_SIZE = 64
# Iterations between checkpoints. Bounds the plan size and the recomputation after executor loss.
_CHECKPOINT_INTERVAL = 4


class GroupGraph:
    """Co-occurrence graph built from ``groups``, each an array of distinct, non-null ``members``.

    A group of n members has about n * n edges, so large groups are never expanded. Nodes in exactly
    the same large groups form a membership class (the ``circle`` column). A node is adjacent to all
    other nodes in classes that share a group with its own, so sums over neighbours reduce to sums
    over classes. Results do not depend on ``max_expanded_size``.
    """

    def __init__(
        self, groups: DataFrame, max_expanded_size: int = _MAX_EXPANDED_GROUP_SIZE
    ) -> None:
        self._groups = materialize(
            groups.select(sort_array("members").alias("members")).distinct()
        )
        is_small = size("members") <= max_expanded_size
        edges = (
            self._groups.where(is_small)
            .withColumn("node", explode("members"))
            .select(
                "node", explode(array_remove("members", col("node"))).alias("neighbour")
            )
            .distinct()
        )
        large_groups = self._groups.where(~is_small)
        self._circles = (
            None if large_groups.isEmpty() else _MembershipClasses(large_groups)
        )
        self._links = materialize(
            self._circles.uncovered(edges) if self._circles else edges
        )

    def nodes(self) -> DataFrame:
        return self._groups.select(explode("members").alias("node")).distinct()

    def neighbour_sums(self, node_values: DataFrame) -> DataFrame:
        """Return each non-isolated node's ``degree`` and the ``total`` of its neighbours' values."""
        if self._circles:
            node_values = materialize(node_values)
        partial_sums = lookup_join(
            self._links, node_values.toDF("neighbour", "total"), "neighbour"
        ).select("node", lit(1).alias("degree"), "total")
        if self._circles:
            partial_sums = partial_sums.unionByName(
                self._circles.neighbour_sums(node_values)
            )
        return partial_sums.groupBy("node").agg(
            F.sum("degree").alias("degree"), F.sum("total").alias("total")
        )

    def degrees(self) -> DataFrame:
        """Return every ``node`` with its number of neighbours as ``degree``."""
        nodes = self.nodes()
        connected_nodes = self.neighbour_sums(nodes.withColumn("value", lit(0)))
        return nodes.join(connected_nodes.drop("total"), "node", "left").fillna(
            0, "degree"
        )

    def components(self) -> DataFrame:
        """Return every ``node`` with its connected ``component`` label.

        An edge from each member to its group's first member gives the same components as the full
        edge set.
        """
        star_edges = self._groups.select(
            get("members", 0).alias("a"), explode("members").alias("b")
        )
        labelled = self.nodes().join(connected_components(star_edges), "node", "left")
        return labelled.withColumn("component", coalesce("component", "node"))

    def page_rank(self, damping: float, iterations: int) -> DataFrame:
        """Return every ``node`` with its ``degree`` and PageRank ``score``. Scores sum to 1.

        Isolated nodes distribute their score evenly over all nodes. They have no incoming edges, so
        they all have the same score, which is computed on the driver without scanning the data.
        """
        degrees = materialize(self.degrees())
        is_isolated = col("degree") == 0
        node_count, isolated_count = degrees.agg(
            count("*"), count_if(is_isolated)
        ).first()
        uniform_weight = base_score = 1 / max(node_count, 1)
        scores = degrees.where(~is_isolated).withColumn("score", lit(base_score))
        for iteration in range(1, iterations + 1):
            base_score = (
                1 - damping + damping * isolated_count * base_score
            ) * uniform_weight
            contributions = scores.select(
                "node", (col("score") / col("degree")).alias("value")
            )
            scores = self.neighbour_sums(contributions).select(
                "node", "degree", (base_score + damping * col("total")).alias("score")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores)
        return scores.unionByName(
            degrees.where(is_isolated).withColumn("score", lit(base_score))
        )


class _MembershipClasses:
    """Equivalence classes of nodes that belong to exactly the same large groups."""

    def __init__(self, groups: DataFrame) -> None:
        memberships = groups.withColumn("group", sha2(to_json("members"), 256)).select(
            "group", explode("members").alias("node")
        )
        # A 128-bit hash identifies a node's set of groups without collecting the set.
        signature = struct(*[bit_xor(xxhash64(lit(seed), "group")) for seed in (0, 1)])
        self._members = materialize(
            memberships.groupBy("node").agg(signature.alias("circle"))
        )
        group_classes = (
            memberships.join(self._members, "node").select("group", "circle").distinct()
        )
        self._overlaps = materialize(
            block_join(group_classes, group_classes.toDF("group", "other"), "group")
            .drop("group")
            .distinct()
        )

    def uncovered(self, edges: DataFrame) -> DataFrame:
        """Return the edges between nodes that share no large group."""
        edges = lookup_join(edges, self._members, "node", how="left")
        edges = lookup_join(
            edges, self._members.toDF("neighbour", "other"), "neighbour", how="left"
        )
        edges = lookup_join(edges, self._overlaps, "circle", "other", how="left_anti")
        return edges.select("node", "neighbour")

    def neighbour_sums(self, node_values: DataFrame) -> DataFrame:
        """Return ``degree`` and ``total`` per ``node``, over its neighbours in large groups."""
        member_values = self._members.join(node_values, "node")
        class_totals = member_values.groupBy(col("circle").alias("other")).agg(
            count("*").alias("size"), F.sum("value").alias("total")
        )
        neighbourhood_totals = (
            lookup_join(self._overlaps, class_totals, "other")
            .groupBy("circle")
            .agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
        )
        return lookup_join(member_values, neighbourhood_totals, "circle").select(
            "node",
            (col("size") - 1).alias("degree"),
            (col("total") - col("value")).alias("total"),
        )
