"""Recall tests for the learned vector index against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import read_sample_rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import create_df
from tracklake.llm import queries
from tracklake.llm.router import partition_graph, build_knn_graph
from tracklake.llm.vector_search import VectorIndex


def vectors(spark, rows):
    df = create_df(spark, "vec_id long, embedding array<double>", rows)
    return df.withColumns(
        {name: lit("extra") for name in ("part", "score", "rank", "parts")}
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, 16))
    return centroids[np.arange(count) % 20] + 0.3 * rng.normal(size=(count, 16))


def compute_recall(results, matrix, query_ids, k):
    """Return recall@k against brute-force search. Also validate ranks and scores."""
    hits = 0
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        neighbours = sorted(row[1:] for row in results if row[0] == query_id)
        ranks, ids, actual_scores = map(list, zip(*neighbours, strict=True))
        assert ranks == list(range(1, k + 1)) and actual_scores == pytest.approx(
            scores[ids], abs=1e-12
        )
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k].tolist()))
    return hits / (k * len(query_ids))


def test_graph_partitions_are_balanced_with_low_edge_cut():
    matrix = make_clustered_vectors(1_000)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    graph = build_knn_graph(matrix, 10)
    partition_ids = partition_graph(graph, matrix, 10, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= 105
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.2


def test_index_trained_on_sample_needs_few_probes_for_clustered_vectors(spark):
    matrix = make_clustered_vectors(3_000)
    df = vectors(spark, enumerate(matrix.tolist()))
    index = VectorIndex.build(df, k=10, sample_size=900)
    assert index.rows.count() == 3_000 and index.probes <= index.router.parts // 4
    results = collect_rows(index.search(df.where("vec_id % 31 = 0")))
    assert compute_recall(results, matrix, range(0, 3_000, 31), k=10) >= 0.9


def test_splits_heavily_duplicated_vectors_and_breaks_ties_by_id(spark):
    matrix = make_clustered_vectors(600)
    matrix[::3] = 2 * matrix[0]
    df = vectors(spark, enumerate(matrix.tolist()))
    index = VectorIndex.build(df, k=5)
    query_df = df.where("vec_id < 60")
    results = collect_rows(index.search(query_df, block_rows=16))
    assert_same_rows(index.search(query_df), results)
    assert [row[2] for row in sorted(results) if row[0] == 6] == [0, 3, 9, 12, 15]
    assert compute_recall(results, matrix, range(60), k=5) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [3.0, 1.0]),
        (1, [3.0, 1.0]),
        (2, [-1.0, 2.0]),
        (2, [5.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    df = vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 1.0])]
    )
    assert_same_rows(
        VectorIndex.build(df).search(df),
        [(0, 1, 1, 3.0), (1, 1, 0, 3.0), (2, 1, 0, -1.0)]
        + [(0, 2, 2, -1.0), (1, 2, 2, -1.0), (2, 2, 1, -1.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    result_df = VectorIndex.build(vectors(spark, rows)).search(vectors(spark, rows))
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_job_reaches_90_percent_recall(spark, samples):
    data_dir = str(samples / "sf0.1")
    rows = sorted(read_sample_rows(data_dir, "embeddings", "vec_id", "embedding"))
    matrix = np.array([embedding for _, embedding in rows])
    results = collect_rows(queries.nearest_embeddings(spark, data_dir))
    assert compute_recall(results, matrix, range(0, len(matrix), 20), k=20) >= 0.9
