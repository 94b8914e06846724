"""Entry points for dashboard views and aggregates over the warehouse tables in ``data_dir``.

``as_of`` is the reference date for classifying songs as new. It defaults to the current date.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.dates import utc_literal
from tracklake.plans.dashboard import catalog_views, drilldowns, publishing, star, views
from tracklake.sources.catalog import namespace_of
from tracklake.sources.scratch import new_scratch_path
from tracklake.sources.store import Store
from tracklake.sources.tables import Tables


def publish_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Register the ten SQL views, write their dashboard extracts, and return row counts."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    return publishing.publish(tables.song, tables.album, tables.artist, store, as_of)


def top_5_artists_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five artists with the most entries among the 50 most popular songs."""
    tables = Tables(spark, data_dir)
    return views.top_5_artists_view(tables.song, tables.artist)


def bottom_5_artists_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five artists with the fewest entries among the 50 most popular songs."""
    tables = Tables(spark, data_dir)
    return views.bottom_5_artists_view(tables.song, tables.artist)


def semi_join_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries for the 50 most popular songs, used by the top and bottom 5 artist views."""
    return views.semi_join_top_songs(Tables(spark, data_dir).song)


def album_performance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return albums ordered by the total popularity of their songs."""
    tables = Tables(spark, data_dir)
    return views.album_performance_comparison(tables.album, tables.song)


def album_release_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total popularity by release month."""
    tables = Tables(spark, data_dir)
    return views.album_release_periods(tables.album, tables.song)


def listener_engagement_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total popularity by the weekday on which songs were added to playlists."""
    return views.listener_engagement_heatmap(Tables(spark, data_dir).song)


def artist_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct songs per artist."""
    tables = Tables(spark, data_dir)
    return views.artist_contributions(tables.song, tables.artist)


def song_duration_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of song duration in one-minute buckets."""
    return views.song_duration_analysis(Tables(spark, data_dir).song)


def new_vs_old_songs_performance(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare the popularity of songs added in the last 20 days with all other songs."""
    return views.new_vs_old_songs_performance(Tables(spark, data_dir).song, as_of)


def top_albums_by_total_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return albums ordered by track count."""
    return views.top_albums_by_total_tracks(Tables(spark, data_dir).album)


def top_bottom_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five artists by mean popularity."""
    tables = Tables(spark, data_dir)
    return views.top_bottom_artists(tables.song, tables.album, tables.artist)


def rank_both_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every artist by mean popularity in both descending and ascending order."""
    tables = Tables(spark, data_dir)
    return drilldowns.rank_artists_by_popularity(
        tables.song, tables.album, tables.artist
    )


def dashboard_slicer_totals(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Aggregate song measures for every combination of recency, weekday and duration filters."""
    return drilldowns.compute_slicer_totals(Tables(spark, data_dir).song, as_of)


def release_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up album and song counts and mean popularity by release month, year and total."""
    tables = Tables(spark, data_dir)
    return drilldowns.release_drilldown(tables.song, tables.album)


def join_song_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join songs to artists and return distinct rows with occurrence counts."""
    tables = Tables(spark, data_dir)
    return star.join_song_artist(tables.song, tables.artist)


def join_album_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join songs to albums and return distinct rows with occurrence counts."""
    tables = Tables(spark, data_dir)
    return star.join_album_song(tables.album, tables.song)


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join songs to both albums and artists and return distinct rows with occurrence counts."""
    tables = Tables(spark, data_dir)
    return star.join_star(tables.song, tables.album, tables.artist)
