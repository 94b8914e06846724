"""Test the shared operators against brute-force reference implementations."""

import random
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, floor, lag, sort_array

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import create_df
from tracklake.operators.graph import GroupGraph
from tracklake.operators.ranking import number_rows, rank_descending
from tracklake.operators.runs import merge_runs
from tracklake.operators.similarity import find_similar_sets

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_rows_are_numbered_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    values = random.Random(1).sample(range(100_000), 3000)
    numbered = number_rows(
        create_df(spark, "value int", zip(values)), [desc("value")], "place"
    )
    expected = [
        (value, rank)
        for rank, value in enumerate(sorted(values, reverse=True), start=1)
    ]
    assert_same_rows(numbered, expected)


def test_ties_share_a_rank_across_partitions(spark, configure):
    configure(NO_COALESCE_CONF)
    scores = random.Random(2).choices([None, 1.5, 2.0, 2.0, 2.0, 7.0, 9.0], k=600)
    ranked = rank_descending(
        create_df(spark, "id int, score double", enumerate(scores)), "score", "rank"
    )
    expected = [
        (key, score, score and 1 + sum((other or 0) > score for other in scores))
        for key, score in enumerate(scores)
    ]
    assert_same_rows(ranked, expected)


@pytest.mark.parametrize("block_length", [1, 7, 1000])
def test_merge_runs_is_independent_of_block_length(spark, block_length):
    values = random.Random(3).choices("aaaab", k=200)
    runs = merge_runs(
        create_df(
            spark,
            "key int, start int, value string, size int",
            [(1, *v, 1) for v in enumerate(values)],
        ),
        keys=["key"],
        start="start",
        block=floor(col("start") / block_length),
        continues=lambda window: col("value") == lag("value").over(window),
        totals=[
            F.min("start").alias("start"),
            F.min("value").alias("value"),
            F.sum("size").alias("size"),
        ],
        number="run",
    )
    expected = [
        (n, value, len(list(run)))
        for n, (value, run) in enumerate(groupby(values), start=1)
    ]
    assert_same_rows(runs.select("run", "value", "size"), expected)


@pytest.mark.parametrize(
    ("threshold", "block_size"), [(0.1, 512), (0.1, 2), (1 / 3, 3), (1.0, 2)]
)
def test_similar_sets_finds_every_pair(spark, monkeypatch, threshold, block_size):
    monkeypatch.setattr("tracklake.operators.joins._BLOCK_SIZE", block_size)
    rng = random.Random(4)
    weights = [1 / (member + 1) for member in range(300)]
    sets = [
        set(rng.choices(range(300), weights, k=rng.randint(0, 25))) for _ in range(150)
    ]
    sets += [sets[0], sets[0], {900}, set(range(900, 910)), set(range(900, 911))]
    expected = [
        (a, b, len(x & y), len(x | y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x & y and len(x & y) / len(x | y) >= threshold
    ]
    sets_df = create_df(spark, "id int, members array<int>", enumerate(map(list, sets)))
    assert_same_rows(find_similar_sets(sets_df, threshold), expected)


def build_adjacency(groups):
    neighbours = {}
    for group in groups:
        for node in group:
            neighbours.setdefault(node, set()).update(set(group) - {node})
    return neighbours


def reference_components(neighbours):
    components, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := set().union(*(neighbours[node] for node in frontier))
            - component
        ):
            component = component | frontier
        unvisited -= component
        components.append(sorted(component))
    return sorted(components)


def collect_components(graph):
    members = (
        graph.components().groupBy("component").agg(sort_array(collect_list("node")))
    )
    return sorted(nodes for _, nodes in collect_rows(members))


@pytest.mark.parametrize("linked_group_size", [3, 64])
def test_graph_results_are_independent_of_group_representation(
    spark, linked_group_size
):
    rng = random.Random(5)
    nodes = [f"n{number}" for number in range(160)]
    groups = [rng.sample(nodes, rng.choice([0, 1, 1, 2, 2, 3, 9])) for _ in range(50)]
    groups += [nodes[:20], nodes[10:30], nodes[:20][::-1], nodes[:2]]
    neighbours = build_adjacency(groups)
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(5):
        dangling_mass = sum(
            score for node, score in scores.items() if not neighbours[node]
        )
        scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(scores)
            + 0.85
            * sum(
                scores[neighbour] / len(neighbours[neighbour]) for neighbour in adjacent
            )
            for node, adjacent in neighbours.items()
        }

    graph = GroupGraph(
        create_df(spark, "members array<string>", zip(groups)), linked_group_size
    )
    expected = [(node, len(neighbours[node]), score) for node, score in scores.items()]
    assert_same_rows(graph.page_rank(damping=0.85, iterations=5), expected)
    assert collect_components(graph) == reference_components(neighbours)


def test_long_chain_across_partitions_is_one_component(spark, configure):
    configure(NO_COALESCE_CONF)
    nodes = [f"n{number:04d}" for number in range(1000)]
    edges = [([a, b],) for a, b in zip(nodes, nodes[1:], strict=False)]
    assert collect_components(
        GroupGraph(create_df(spark, "members array<string>", edges))
    ) == [nodes]


def test_large_groups_are_not_expanded_into_edges(spark):
    nodes = [f"n{number}" for number in range(60_000)]
    graph = GroupGraph(
        create_df(
            spark, "members array<string>", [(nodes[:40_000],), (nodes[20_000:],)]
        )
    )
    assert_same_rows(
        graph.degrees().groupBy("degree").count(), [(39_999, 40_000), (59_999, 20_000)]
    )
