"""Fixed-width feature encoding for the random forest.

Spark's trees store every example as a dense array, so one-hot encoding album and artist names would
take O(examples * categories) memory. Target and count encoding are used instead: each category is
represented by the mean popularity and count of its training examples. Category statistics are kept
in a lookup table and joined to the examples.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    lit,
    map_from_entries,
    map_values,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType

from tracklake.functions.arrays import array_sum
from tracklake.functions.hashing import stable_fold
from tracklake.operators.joins import lookup_join
from tracklake.plans.modelling.examples import LABEL, SEED, fill_missing
from tracklake.plans.modelling.features import (
    CATEGORICAL_COLUMNS,
    NUMERIC_FEATURES,
    SCALED_FEATURES,
    feature_ranges,
    numeric_features,
)
from tracklake.schemas import DOUBLE, INT, LONG, TEXT, struct
from tracklake.session import run_concurrently
from tracklake.sources.scratch import materialize

FEATURE_NAMES = [
    *NUMERIC_FEATURES,
    *[
        f"{column}_{stat}"
        for column in CATEGORICAL_COLUMNS
        for stat in ("mean_popularity", "examples")
    ],
]

_INPUT_COLUMNS = [
    "duration_ms",
    "total_tracks",
    "song_added",
    "release_date",
    *CATEGORICAL_COLUMNS,
]
_NUM_FOLDS = 10
_NO_FOLD = 0
# Smooth each category mean towards the global mean, weighting the prior as this many examples.
_PRIOR_WEIGHT = 1.0

_CATEGORY_KEYS = ["column_name", "category"]
_STAT_COLUMNS = ["total", "examples"]
_CATEGORY_STATS_SCHEMA = struct(
    column_name=TEXT,
    category=TEXT,
    folds=MapType(INT, struct(total=LONG, examples=LONG)),
)
_SUMMARY_SCHEMA = struct(
    example_count=LONG,
    mean_label=DOUBLE,
    **{name: ArrayType(DOUBLE) for name in SCALED_FEATURES},
)


@dataclass(frozen=True)
class FeatureEncoding:
    """Training set statistics: example count, mean label, feature ranges and category totals."""

    summary: Row
    names: DataFrame

    @classmethod
    def fit_encode(cls, examples: DataFrame) -> tuple[Self, DataFrame]:
        """Fit an encoding on labelled examples and return it with their labels and ``features``.

        Categories are encoded out of fold to prevent target leakage. Otherwise a song's own labels
        would be part of its features, and the forest would overfit to them.
        """
        filled = fill_missing(examples, *_INPUT_COLUMNS).withColumn(
            "name_fold", _assign_fold()
        )
        global_stats = filled.agg(
            F.count("*").alias("example_count"),
            zeroifnull(avg(LABEL)).alias("mean_label"),
            *feature_ranges(),
        )
        category_stats = (
            filled.unpivot([LABEL, "name_fold"], CATEGORICAL_COLUMNS, *_CATEGORY_KEYS)
            .groupBy(*_CATEGORY_KEYS, "name_fold")
            .agg(F.sum(LABEL).alias("total"), F.count("*").alias("examples"))
            .withColumn("sums", F.struct(*_STAT_COLUMNS))
            .groupBy(*_CATEGORY_KEYS)
            .agg(
                map_from_entries(collect_list(F.struct("name_fold", "sums"))).alias(
                    "folds"
                )
            )
        )
        encoding = cls(
            *run_concurrently(
                examples.sparkSession,
                [global_stats.first, lambda: materialize(category_stats)],
            )
        )
        return encoding, encoding.encode(examples, out_of_fold=True).select(
            LABEL, "features"
        )

    @property
    def example_count(self) -> int:
        return self.summary.example_count

    def encode(self, examples: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Add a ``features`` column, handling nulls and unseen categories. Labels are not read.

        With ``out_of_fold``, the fold containing an example's song is excluded from its category
        statistics.
        """
        filled = fill_missing(
            examples.withColumn("_given", F.struct("*")), *_INPUT_COLUMNS
        )
        held_out_fold = _assign_fold() if out_of_fold else lit(_NO_FOLD)
        features = list(numeric_features(self.summary).values())
        prior = _PRIOR_WEIGHT * self.summary.mean_label
        # Sum across folds once per category, so each example only has to subtract its own fold.
        folds = map_values("folds")
        sums = F.struct(
            "folds", *[array_sum(folds[stat]).alias(stat) for stat in _STAT_COLUMNS]
        )
        for column in CATEGORICAL_COLUMNS:
            category_stats = self.names.where(col("column_name") == column).select(
                col("category").alias(column), sums.alias(f"_{column}")
            )
            filled = lookup_join(filled, category_stats, column, how="left")
            stats = col(f"_{column}")
            held_out_stats = try_element_at(stats["folds"], held_out_fold)
            total, count = (
                zeroifnull(stats[stat]) - zeroifnull(held_out_stats[stat])
                for stat in _STAT_COLUMNS
            )
            features += [(total + prior) / (count + _PRIOR_WEIGHT), count]
        return filled.select(
            "_given.*", array_to_vector(array(*features)).alias("features")
        )

    def save(self, path: str) -> None:
        values = [
            lit(self.summary[f.name]).cast(f.dataType).alias(f.name)
            for f in _SUMMARY_SCHEMA
        ]
        one_row = self.names.sparkSession.range(1, numPartitions=1)
        one_row.select(*values).write.parquet(f"{path}/summary")
        self.names.write.parquet(f"{path}/names")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary").first(),
            spark.read.schema(_CATEGORY_STATS_SCHEMA).parquet(f"{path}/names"),
        )


def _assign_fold() -> Column:
    return stable_fold(["song_id"], _NUM_FOLDS, SEED, "name encoding")
