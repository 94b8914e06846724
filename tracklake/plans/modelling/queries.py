"""Entry points for the modelling jobs, which read the tables in ``data_dir``.

Jobs that persist results write a new version under ``output_dir``, which defaults to a new
directory in the cluster's shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators.frames import null_profile
from tracklake.operators.normalize import decode_snapshots
from tracklake.plans.maintenance.rebuilds import current_catalog
from tracklake.plans.modelling import (
    curation,
    examples,
    features,
    forecast,
    metrics,
    validation,
)
from tracklake.plans.modelling.forest import MODEL_DATASET, PopularityModel
from tracklake.plans.modelling.holdout import HoldoutRun
from tracklake.sources.scratch import materialize
from tracklake.sources.store import Store
from tracklake.sources.tables import Tables


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join songs with their albums and artists to build the training frame."""
    tables = Tables(spark, data_dir)
    return examples.build_training_frame(tables.song, tables.album, tables.artist)


def training_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the training frame."""
    return null_profile(training_frame(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the training frame with the default value for each data type."""
    return examples.fill_missing(training_frame(spark, data_dir))


def song_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the training frame, extract date parts and scale durations and track counts."""
    return features.build_song_features(materialize(fill_missing(spark, data_dir)))


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-hot vocabulary for album and artist names."""
    return features.build_one_hot_vocabulary(fill_missing(spark, data_dir))


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each training row's label and sparse feature vector and return the non-zero entries."""
    filled = materialize(fill_missing(spark, data_dir))
    vocabulary = features.build_one_hot_vocabulary(filled)
    outputs = Store(spark, output_dir).replace_all(
        {
            "vectors": features.build_feature_vectors(filled, vocabulary),
            "indicators": vocabulary,
        }
    )
    return features.explode_feature_vectors(outputs["vectors"])


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the null-filled training frame 80/20 into train and test rows."""
    return examples.train_test_split(fill_missing(spark, data_dir))


def train_popularity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the popularity model, save it with its reports, and score the held-out rows."""
    run = HoldoutRun(training_frame(spark, data_dir))
    run.write_results(Store(spark, output_dir))
    return run.scored()


def popularity_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the popularity model's mean squared error and R-squared on held-out rows."""
    return _get_training_report(spark, data_dir, output_dir, "metrics")


def top_feature_importances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the popularity model's top ten features by importance."""
    return _get_training_report(spark, data_dir, output_dir, "top_features").orderBy(
        "importance_rank"
    )


def residual_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the held-out predictions and residuals by actual popularity."""
    return _get_training_report(spark, data_dir, output_dir, "residual_profile")


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate album and artist means as baselines for the popularity model."""
    return metrics.baseline_metrics(Tables(spark, data_dir).song)


def cross_validate_by_song(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return an out-of-fold prediction for each song and write per-fold metrics."""
    songs = examples.build_song_examples(_build_catalog(Tables(spark, data_dir)))
    predictions = materialize(validation.cross_validate(songs))
    Store(spark, output_dir).add_version(
        {"fold_metrics": validation.fold_metrics(predictions)}
    )
    return predictions


def tune_popularity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the forest's maximum depth on a validation set and save the best model."""
    model, errors = validation.tune_depth(
        examples.build_song_examples(_build_catalog(Tables(spark, data_dir)))
    )
    Store(spark, output_dir).add_version({MODEL_DATASET: model, "depth_errors": errors})
    return errors


def predict_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every current song with the model in ``output_dir``, training one if there is none."""
    catalog = materialize(_build_catalog(Tables(spark, data_dir)))
    model = curation.load_or_fit_model(Store(spark, output_dir), lambda: catalog)
    return curation.score_catalog(catalog, model)


def hit_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the new songs in the pending snapshots by predicted popularity."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    store.add_version(
        {MODEL_DATASET: curation.fit_catalog_model(_build_catalog(tables))}
    )
    snapshots = decode_snapshots(tables.raw_snapshots)
    ranked = curation.hit_candidates(
        snapshots, tables.song, PopularityModel.load(store)
    )
    return store.replace("hit_candidates", ranked)


def optimize_playlist_lineups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest up to five swaps per playlist that raise its predicted popularity."""
    tables = Tables(spark, data_dir)
    catalog = materialize(_build_catalog(tables))
    model = curation.fit_catalog_model(catalog)
    swaps = curation.optimize_lineups(tables.playlist_fetches, catalog, model)
    return Store(spark, output_dir).replace("lineup_swaps", swaps)


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each song's popularity one week ahead, backtested on the latest week."""
    return forecast.forecast_latest_week(Tables(spark, data_dir).song)


def _get_training_report(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    """Read a training report from ``output_dir``, training a model only if it is missing."""
    store = Store(spark, output_dir)
    if not store.files.exists(store.path(name)):
        train_popularity_model(spark, data_dir, store.folder)
    return store.current(name)


def _build_catalog(tables: Tables) -> DataFrame:
    return current_catalog(tables.song, tables.album, tables.artist)
