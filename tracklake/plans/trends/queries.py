"""Entry points for the charts and trends, which read the warehouse tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans.trends import charts, popularity, releases
from tracklake.sources.tables import Tables


def current_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current top 50 songs by popularity, with their artists."""
    tables = Tables(spark, data_dir)
    return charts.current_top_songs(tables.song, tables.artist)


def daily_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five artists with the most songs in each day's top 50."""
    return charts.daily_top_artists(Tables(spark, data_dir).song)


def top_songs_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's three most popular songs."""
    return charts.top_songs_per_artist(Tables(spark, data_dir).song)


def artist_performance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists by average current popularity, with song duration and appearance counts."""
    return charts.compute_artist_performance(Tables(spark, data_dir).song)


def song_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's daily popularity, with its change and 7-day moving average."""
    return popularity.compute_song_trend(Tables(spark, data_dir).song)


def weekly_popularity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-rising and ten fastest-falling songs of each week."""
    return popularity.find_weekly_movers(Tables(spark, data_dir).song)


def recent_releases_vs_older(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily popularity of recent releases with that of older songs."""
    tables = Tables(spark, data_dir)
    return releases.compare_recent_and_older_releases(tables.song, tables.album)


def release_to_playlist_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from release to first playlist placement, by placement month."""
    tables = Tables(spark, data_dir)
    return releases.compute_playlist_lag(tables.song, tables.album)
