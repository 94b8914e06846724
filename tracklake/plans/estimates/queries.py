"""Entry points for approximate queries over the song table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans.estimates import sketches
from tracklake.sources.tables import Tables


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct songs, albums and artists across playlists per day and trailing week."""
    return sketches.estimate_daily_reach(Tables(spark, data_dir).song)


def approx_artist_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct songs and snapshot appearances per artist."""
    return sketches.artist_contributions(Tables(spark, data_dir).song)


def approx_track_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly quantiles of song duration and popularity."""
    return sketches.estimate_track_quantiles(Tables(spark, data_dir).song)


def approx_frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists that appear most frequently in playlists, with approximate counts."""
    return sketches.find_frequent_artists(Tables(spark, data_dir).song)
