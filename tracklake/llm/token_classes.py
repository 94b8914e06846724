"""Count-based component of a class-factored language model.

Tokens are clustered into classes, which the network predicts. A token's probability within its
class is estimated from bigram counts in the corpus.

Both are fitted from a DataFrame of ``previous``, ``token`` and ``count``. It stays distributed; the
driver only collects aggregates bounded by the vocabulary size and the most frequent bigrams.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from tracklake.llm.attention import ModelShape
from tracklake.llm.tasks import Batches, map_batches
from tracklake.sources.scratch import materialize

# Tokens are clustered by the distribution of their preceding token over this many buckets.
_CONTEXT_KINDS = 61
_CLUSTERING_STEPS = 12
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class Vocabulary:
    """Maps each token id to its network input, class and within-class unigram log probability.

    The most frequent tokens get a dedicated input; the rest share the input of their class.
    """

    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    @classmethod
    def fit(cls, bigrams: DataFrame, end_id: int, shape: ModelShape) -> "Vocabulary":
        cell = col("token") * _CONTEXT_KINDS + col("previous") % _CONTEXT_KINDS
        cells, sums = _sum_by_cell(bigrams.withColumn("cell", cell))
        counts = np.zeros((end_id + 1, _CONTEXT_KINDS))
        counts.ravel()[cells] = sums
        frequency = counts.sum(axis=1) + _PSEUDO_COUNT
        ids_by_frequency = np.argsort(-frequency, kind="stable")

        class_of = np.argsort(ids_by_frequency) % shape.classes
        for _ in range(_CLUSTERING_STEPS):
            centroids = np.eye(shape.classes)[class_of].T @ counts + _PSEUDO_COUNT
            centroids /= centroids.sum(axis=1, keepdims=True)
            class_of = (counts @ np.log(centroids).T).argmax(axis=1)
            # Pin the most frequent tokens to separate classes, which also prevents empty classes.
            class_of[ids_by_frequency[: shape.classes]] = np.arange(shape.classes)

        frequent_ids = ids_by_frequency[: shape.inputs - shape.classes]
        input_of = class_of.copy()
        input_of[frequent_ids] = shape.classes + np.arange(len(frequent_ids))
        log_share = np.log(frequency / np.bincount(class_of, frequency)[class_of])
        return cls(input_of, class_of, log_share)

    @property
    def end_id(self) -> int:
        return len(self.class_of) - 1

    def pairs(self, previous_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Encode each bigram as a single integer key."""
        return previous_ids.astype(np.int64) * len(self.class_of) + ids


@dataclass(frozen=True)
class ClassShares:
    """Within-class token probabilities, conditioned on the previous token.

    Bigram counts are smoothed towards the unigram probabilities (Witten and Bell, 1991).
    ``log_reserve`` holds the log backoff weights, indexed by previous id and class. ``log_gains``
    holds the log probability that the observed counts add for the ``common`` bigrams.
    """

    vocabulary: Vocabulary
    log_reserve: np.ndarray
    common: np.ndarray
    log_gains: np.ndarray

    @classmethod
    def fit(
        cls,
        bigrams: DataFrame,
        vocabulary: Vocabulary,
        shape: ModelShape,
        max_common: int,
    ) -> tuple["ClassShares", DataFrame | None]:
        """Fit the model, keeping at most ``max_common`` of the most frequent bigrams in memory.

        Returns the model and the ``pair`` and ``gain`` of the other bigrams, or None if all fit.
        """
        schema = "cell long, count long"
        cells = map_batches(
            bigrams, _contexts, schema, vocabulary.class_of, shape.classes
        )
        cells, sums = _sum_by_cell(cells)
        counts = np.zeros((2, vocabulary.end_id + 1, shape.classes))
        counts.ravel()[cells] = sums
        distinct_counts = np.int32(counts[1].clip(min=1))
        log_backoff = np.float32(-np.log1p(counts[0] / distinct_counts))

        count_bucket = floor(4 * log2("count"))
        n_bigrams, min_common_bucket = 0, float("inf")
        for bucket, size in sorted(
            bigrams.groupBy(count_bucket).count().collect(), reverse=True
        ):
            n_bigrams += size
            if n_bigrams <= max_common:
                min_common_bucket = bucket
        common, rare = (
            map_batches(
                bigrams.where(condition),
                _gains,
                "pair long, gain double",
                vocabulary,
                distinct_counts,
            )
            for condition in (
                count_bucket >= min_common_bucket,
                count_bucket < min_common_bucket,
            )
        )
        table = common.toArrow()
        model = cls(
            vocabulary, log_backoff, table["pair"].to_numpy(), table["gain"].to_numpy()
        )
        return model, materialize(rare) if n_bigrams > max_common else None

    def log_probabilities(
        self, previous_ids: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each token's within-class probability given its previous id.

        The caller must still add the gains of any :meth:`uncommon_pairs` seen in training.
        """
        return (
            self.vocabulary.log_share.take(ids)
            + self.log_reserve[previous_ids, self.vocabulary.class_of.take(ids)]
            + self._gain_at.take(
                self._index.get_indexer(self.vocabulary.pairs(previous_ids, ids))
            )
        )

    def uncommon_pairs(
        self, previous_ids: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and keys of the bigrams that are not in ``common``."""
        bigram_keys = self.vocabulary.pairs(previous_ids, ids)
        positions = np.flatnonzero(self._index.get_indexer(bigram_keys) < 0)
        return positions, bigram_keys[positions]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.common)

    @cached_property
    def _gain_at(self) -> np.ndarray:
        # A missing bigram has index -1, which maps to the appended zero gain.
        return np.append(self.log_gains, 0.0)


def _contexts(batches: Batches, class_of: np.ndarray, classes: int) -> Batches:
    """Yield partial counts of total and distinct tokens, keyed by previous id and class."""
    for batch in batches:
        previous_ids, ids, counts = (
            batch[name].to_numpy() for name in ("previous", "token", "count")
        )
        cells = previous_ids * classes + class_of[ids]
        for table_index, increments in enumerate([counts, np.ones_like(counts)]):
            yield pa.record_batch(
                {
                    "cell": table_index * len(class_of) * classes + cells,
                    "count": increments,
                }
            )


def _gains(batches: Batches, vocabulary: Vocabulary, variety: np.ndarray) -> Batches:
    for batch in batches:
        previous_ids, ids, counts = (
            batch[name].to_numpy() for name in ("previous", "token", "count")
        )
        pseudo_counts = variety[previous_ids, vocabulary.class_of[ids]] * np.exp(
            vocabulary.log_share[ids]
        )
        gains = np.log1p(counts / pseudo_counts)
        yield pa.record_batch(
            {"pair": vocabulary.pairs(previous_ids, ids), "gain": gains}
        )


def _sum_by_cell(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    sums = counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return sums["cell"].to_numpy(), sums["count"].to_numpy()
