"""Entry points for the playlist analyses, which read the playlist fetches in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans.playlists import contents, history
from tracklake.sources.store import Store
from tracklake.sources.tables import Tables


def flatten_playlist_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table with one row per fetched item, including its playlist and position."""
    items = contents.playlist_items(Tables(spark, data_dir).playlist_fetches)
    return Store(spark, output_dir).replace("playlist_items", items)


def playlist_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare playlists by current track count, duration, popularity and distinct artists."""
    tables = Tables(spark, data_dir)
    return contents.playlist_profile(tables.playlists, tables.playlist_fetches)


def playlist_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playlist pairs whose song sets have a Jaccard similarity of at least 0.1."""
    return contents.compute_playlist_overlap(Tables(spark, data_dir).playlist_fetches)


def playlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the songs that entered, left or moved between consecutive states of each playlist."""
    states = history.build_playlist_states(Tables(spark, data_dir).playlist_fetches)
    return history.detect_playlist_changes(states)


def playlist_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous period a song was on a playlist, with its length and best position."""
    states = history.build_playlist_states(Tables(spark, data_dir).playlist_fetches)
    return history.compute_playlist_stays(states)
