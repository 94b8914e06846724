"""Learn a vector space partitioning from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut.
A small classifier is then trained to predict which partitions contain a vector's neighbours.
"""

from dataclasses import dataclass

import numpy as np

from tracklake.llm.optimize import minimize
from tracklake.llm.ragged import concat_ranges

_GRAPH_DEGREE = 10
_MAX_IMBALANCE = 1.05
_NUM_SWEEPS = 30
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class Router:
    """Softmax regression from normalized vectors to partitions. The last weight row is the bias."""

    weights: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int) -> "Router":
        graph = build_knn_graph(sample, _GRAPH_DEGREE)
        labels = partition_graph(
            graph, sample, num_partitions, np.random.default_rng(seed)
        )
        neighbour_labels = np.column_stack([labels, labels[graph]])
        rows = np.repeat(np.arange(len(sample)), neighbour_labels.shape[1])
        targets = (
            _count_cooccurrences(
                rows, neighbour_labels.ravel(), len(sample), num_partitions
            )
            / neighbour_labels.shape[1]
        )
        features = _build_features(sample)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ weights.reshape(-1, num_partitions)
            logits -= logits.max(axis=1, keepdims=True)
            exp_logits = np.exp(logits)
            totals = exp_logits.sum(axis=1, keepdims=True)
            loss = (
                np.log(totals).sum() - np.vdot(targets, logits) + weights @ weights / 2
            )
            return (
                loss,
                (features.T @ (exp_logits / totals - targets)).ravel() + weights,
            )

        initial_weights = np.zeros(features.shape[1] * num_partitions)
        return cls(
            minimize(objective, initial_weights, steps=30).reshape(-1, num_partitions)
        )

    @property
    def parts(self) -> int:
        return self.weights.shape[1]

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(
            -_build_features(vectors) @ self.weights, axis=1, kind="stable"
        )


def build_knn_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each vector's top ``degree`` other vectors by inner product."""
    degree = min(degree, len(vectors) - 1)
    vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
    graph = np.empty((len(vectors), degree), np.int64)
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        distances = -vectors[start : start + _ROW_BATCH_SIZE] @ vectors.T
        np.fill_diagonal(distances[:, start:], np.inf)
        graph[start : start + _ROW_BATCH_SIZE] = np.argpartition(distances, degree)[
            :, :degree
        ]
    return graph


def partition_graph(
    graph: np.ndarray,
    vectors: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Assign each node to a partition using size-constrained label propagation.

    Nodes are initially assigned to the nearest of a set of random seed nodes. Each sweep freezes
    about half of the nodes so that neighbours do not oscillate, and moves the rest towards the
    partition containing most of their neighbours.
    """
    num_nodes = len(graph)
    capacity = int(np.ceil(_MAX_IMBALANCE * num_nodes / num_partitions))
    src = np.repeat(np.arange(num_nodes), graph.shape[1])
    dst = graph.ravel()
    src, dst = np.append(src, dst), np.append(dst, src)
    features = _build_features(vectors)
    labels = _assign_with_capacity(
        features @ features[rng.choice(num_nodes, num_partitions, replace=False)].T,
        capacity,
    )
    for _ in range(_NUM_SWEEPS):
        scores = _count_cooccurrences(
            src, labels[dst], num_nodes, num_partitions
        ) + rng.random((num_nodes, num_partitions))
        frozen = np.flatnonzero(rng.random(num_nodes) < 0.5)
        scores[frozen, labels[frozen]] = np.inf
        labels = _assign_with_capacity(scores, capacity)
    return labels


def _assign_with_capacity(scores: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each row to its top-scoring column with spare capacity, prioritizing higher scores."""
    assignments = np.full(len(scores), -1)
    remaining = np.full(scores.shape[1], capacity)
    while len(unassigned := np.flatnonzero(assignments < 0)):
        best_cols = np.where(remaining > 0, scores[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-scores[unassigned, best_cols], best_cols))
        counts = np.bincount(best_cols, minlength=len(remaining))
        accepted = order[concat_ranges(0, counts) < remaining[best_cols[order]]]
        assignments[unassigned[accepted]] = best_cols[accepted]
        remaining = np.maximum(remaining - counts, 0)
    return assignments


def _count_cooccurrences(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, num_cols: int
) -> np.ndarray:
    return np.bincount(
        rows * num_cols + columns, minlength=num_rows * num_cols
    ).reshape(num_rows, num_cols)


def _build_features(vectors: np.ndarray) -> np.ndarray:
    """Normalize each vector to unit root mean square and append a constant bias feature."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    scaled /= np.sqrt(np.mean(scaled * scaled, axis=1, keepdims=True))
    return np.column_stack([scaled, np.ones(len(vectors))])
