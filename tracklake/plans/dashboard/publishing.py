"""Publish the views for SQL users and the dashboard."""

from datetime import date

from pyspark.sql import DataFrame

from tracklake.operators.frames import count_rows_per_frame
from tracklake.plans.dashboard import views
from tracklake.sources.store import Store


def register_views(
    song: DataFrame, album: DataFrame, artist: DataFrame, as_of: date | None = None
) -> list[str]:
    """Create or replace the ten temporary views and return their names.

    If ``as_of`` is omitted, songs are classified as new relative to the date at query time.
    """
    definitions = {
        "top_5_artists_view": views.top_5_artists_view(song, artist),
        "bottom_5_artists_view": views.bottom_5_artists_view(song, artist),
        "album_performance_comparison": views.album_performance_comparison(album, song),
        "album_release_periods": views.album_release_periods(album, song),
        "listener_engagement_heatmap": views.listener_engagement_heatmap(song),
        "artist_contributions": views.artist_contributions(song, artist),
        "song_duration_analysis": views.song_duration_analysis(song),
        "new_vs_old_songs_performance": views.new_vs_old_songs_performance(song, as_of),
        "top_albums_by_total_tracks": views.top_albums_by_total_tracks(album),
        "top_bottom_artists": views.top_bottom_artists(song, album, artist),
    }
    for name, definition in definitions.items():
        definition.createOrReplaceTempView(name)
    return list(definitions)


def publish(
    song: DataFrame,
    album: DataFrame,
    artist: DataFrame,
    store: Store,
    as_of: date | None = None,
) -> DataFrame:
    """Register the views, write their results as a single new version, and return row counts.

    ``as_of`` defaults to the current date.
    """
    view_names = register_views(song, album, artist, as_of)
    extracts = store.replace_all({name: store.spark.table(name) for name in view_names})
    return count_rows_per_frame(extracts, "view_name")
