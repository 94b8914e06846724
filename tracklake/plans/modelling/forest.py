"""The random forest that predicts popularity, together with its feature encoding."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, map_from_arrays, xxhash64

from tracklake.operators.ranking import top_k
from tracklake.plans.modelling.encoding import FEATURE_NAMES, FeatureEncoding
from tracklake.plans.modelling.examples import LABEL, SEED
from tracklake.session import cached, run_concurrently
from tracklake.sources.store import Store

MODEL_DATASET = "model"

# Each partition shuffles statistics for all active tree nodes, so the overhead of small partitions
# outweighs the extra parallelism.
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 1_000_000
# Use minimum-size partitions up to this count, then increase the partition size.
_MAX_SMALL_PARTITIONS = 64
# Each training pass updates node statistics by random access, which is much faster when they fit
# in the CPU cache. Capping memory per pass requires more passes, so it only pays off above this
# row count. How nodes are grouped into passes does not affect the fitted trees.
_MAX_ROWS_FOR_WIDE_PASSES = _MAX_SMALL_PARTITIONS * _MIN_PARTITION_ROWS
_NARROW_PASS_MB = 2


@dataclass(frozen=True)
class ForestSize:
    """Random forest size hyperparameters.

    Training and scoring cost grows with ``trees``; model size doubles with each level of depth.
    """

    trees: int
    max_depth: int


# The main modelling job uses the full forest; jobs that fit several or serve one use the light one.
FULL_FOREST = ForestSize(trees=100, max_depth=6)
LIGHT_FOREST = ForestSize(trees=30, max_depth=7)


@dataclass(frozen=True)
class PopularityModel:
    """A fitted forest and encoding. If fitted on empty data, it has no forest and predicts null."""

    encoding: FeatureEncoding
    forest: RandomForestRegressionModel | None

    @classmethod
    def fit(cls, examples: DataFrame, size: ForestSize, seed: int = SEED) -> Self:
        """Fit on labelled examples. They are scanned several times, so materialize them first."""
        return cls.fit_sizes(examples, [size], seed)[0]

    @classmethod
    def fit_sizes(
        cls, examples: DataFrame, sizes: Sequence[ForestSize], seed: int = SEED
    ) -> list[Self]:
        """Fit one model per size concurrently, reusing the same encoded examples."""
        encoding, encoded = FeatureEncoding.fit_encode(examples)
        if not encoding.example_count:
            return [cls(encoding, None) for _ in sizes]
        with cached(
            _repartition_deterministically(encoded, encoding.example_count)
        ) as train_df:
            estimators = [
                _build_estimator(size, seed, encoding.example_count) for size in sizes
            ]
            jobs = [partial(estimator.fit, train_df) for estimator in estimators]
            return [
                cls(encoding, model)
                for model in run_concurrently(examples.sparkSession, jobs)
            ]

    def predict(self, examples: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Add a ``predicted`` column. Examples may contain nulls and unseen categories.

        Set ``out_of_fold`` when scoring songs the model was trained on, so that their own labels
        do not leak into their features.
        """
        if self.forest is None:
            return examples.withColumn("predicted", lit(None).cast("double"))
        return self.forest.transform(self.encoding.encode(examples, out_of_fold)).drop(
            "features"
        )

    def top_features(self, k: int = 10) -> DataFrame:
        """Return the top ``k`` features by impurity-based feature importance."""
        scores = (
            []
            if self.forest is None
            else self.forest.featureImportances.toArray().tolist()
        )
        importances = map_from_arrays(
            lit(FEATURE_NAMES[: len(scores)]).cast("array<string>"),
            lit(scores).cast("array<double>"),
        )
        spark = self.encoding.names.sparkSession
        features = spark.tvf.explode(importances).toDF("feature", "importance")
        ranked = top_k(features, [desc("importance"), "feature"], k, "importance_rank")
        return ranked.select("importance_rank", "feature", "importance")

    def save(self, path: str) -> None:
        self.encoding.save(f"{path}/encoding")
        if self.forest is not None:
            self.forest.save(f"{path}/forest")

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the latest model written to ``store`` as ``MODEL_DATASET``."""
        path = store.current_path(MODEL_DATASET)
        has_forest = store.files.exists(f"{path}/forest")
        forest = (
            RandomForestRegressionModel.load(f"{path}/forest") if has_forest else None
        )
        return cls(FeatureEncoding.load(store.spark, f"{path}/encoding"), forest)


def _build_estimator(
    size: ForestSize, seed: int, row_count: int
) -> RandomForestRegressor:
    estimator = RandomForestRegressor(
        labelCol=LABEL,
        predictionCol="predicted",
        numTrees=size.trees,
        maxDepth=size.max_depth,
        featureSubsetStrategy="all",
        seed=seed,
    )
    if row_count > _MAX_ROWS_FOR_WIDE_PASSES:
        estimator.setMaxMemoryInMB(_NARROW_PASS_MB)
    return estimator


def _repartition_deterministically(encoded: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by row hash, with a partition count that depends only on ``row_count``.

    Bootstrap sampling depends on row position. Deterministic partitioning and ordering keep the
    samples the same when a lost partition is recomputed or the job runs on a different cluster.
    """
    num_partitions = max(
        min(_MAX_SMALL_PARTITIONS, math.ceil(row_count / _MIN_PARTITION_ROWS)),
        math.ceil(row_count / _MAX_PARTITION_ROWS),
    )
    return (
        encoded.withColumn("_place", xxhash64(*encoded.columns))
        .repartition(num_partitions, "_place")
        .sortWithinPartitions("_place")
        .drop("_place")
    )
