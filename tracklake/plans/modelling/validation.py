"""Cross-validation and hyperparameter tuning for the random forest, using held-out songs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from tracklake.functions.hashing import stable_fold, stable_fraction
from tracklake.operators.frames import union_all
from tracklake.plans.modelling.examples import LABEL, SEED, TEST_FRACTION
from tracklake.plans.modelling.forest import LIGHT_FOREST, ForestSize, PopularityModel
from tracklake.plans.modelling.metrics import mean_squared_error, r_squared
from tracklake.session import run_concurrently
from tracklake.sources.scratch import materialize


def cross_validate(
    songs: DataFrame, folds: int = 3, size: ForestSize = LIGHT_FOREST
) -> DataFrame:
    """Return each song's ``actual`` and out-of-fold ``predicted`` popularity.

    The encoding is also fitted per fold, to prevent target leakage through categorical features.
    """
    songs = materialize(songs).withColumn(
        "fold", stable_fold(["song_id"], folds, SEED, "folds")
    )

    def predict_fold(fold: int) -> DataFrame:
        is_holdout = col("fold") == fold
        return PopularityModel.fit(songs.where(~is_holdout), size).predict(
            songs.where(is_holdout)
        )

    jobs = [partial(predict_fold, fold) for fold in range(1, folds + 1)]
    predictions = union_all(run_concurrently(songs.sparkSession, jobs))
    return predictions.select(
        "song_id", col(LABEL).alias("actual"), "fold", "predicted"
    )


def fold_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the song count, MSE and R-squared per fold from :func:`cross_validate` output."""
    actual = col("actual")
    predicted = col("predicted")
    return predictions.groupBy("fold").agg(
        count("*").alias("song_count"),
        mean_squared_error(actual, predicted).alias("mse"),
        r_squared(actual, predicted).alias("r2"),
    )


def tune_depth(
    songs: DataFrame,
    depths: Sequence[int] = (2, 5, 8),
    num_trees: int = LIGHT_FOREST.trees,
) -> tuple[PopularityModel, DataFrame]:
    """Return the model with the lowest validation MSE, and the metrics for all ``depths``.

    Ties are broken by the smallest depth.
    """
    songs = materialize(songs)
    is_holdout = stable_fraction(["song_id"], SEED, "validation") < TEST_FRACTION
    sizes = [ForestSize(num_trees, depth) for depth in depths]
    models = dict(
        zip(
            depths,
            PopularityModel.fit_sizes(songs.where(~is_holdout), sizes),
            strict=True,
        )
    )
    errors = materialize(
        union_all(
            model.predict(songs.where(is_holdout)).agg(
                lit(depth).alias("max_depth"),
                (count("*") + model.encoding.example_count).alias("song_count"),
                count("*").alias("validation_count"),
                mean_squared_error(col(LABEL), col("predicted")).alias(
                    "validation_mse"
                ),
            )
            for depth, model in models.items()
        )
    )
    best_depth = (
        errors.orderBy(asc_nulls_last("validation_mse"), "max_depth").first().max_depth
    )
    return models[best_depth], errors.withColumn(
        "chosen", col("max_depth") == best_depth
    )
