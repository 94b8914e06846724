"""Star schema joins underlying the dashboard views, for ad hoc analysis.

Each join returns the distinct rows of a regular inner join, with their occurrence count in
``copies``. Weighting by ``copies`` reproduces any aggregate over the regular join, which is far too
large to materialize.
"""

from pyspark.sql import DataFrame

from tracklake.operators.joins import count_occurrences, weighted_join


def join_song_artist(song: DataFrame, artist: DataFrame) -> DataFrame:
    """Join songs to artist names."""
    return weighted_join(
        _count_song_occurrences(song), _count_artist_occurrences(artist), "artist_id"
    )


def join_album_song(album: DataFrame, song: DataFrame) -> DataFrame:
    """Join songs to album attributes."""
    albums = album.withColumnRenamed("name", "album_name")
    album_columns = ["album_id", "album_name", "release_date", "total_tracks"]
    return weighted_join(
        _count_song_occurrences(song),
        count_occurrences(albums, album_columns),
        "album_id",
    )


def join_star(song: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """Join songs to both album attributes and artist names."""
    return weighted_join(
        join_album_song(album, song), _count_artist_occurrences(artist), "artist_id"
    )


def _count_song_occurrences(song: DataFrame) -> DataFrame:
    return count_occurrences(
        song, ["song_id", "album_id", "artist_id", "duration_ms", "popularity"]
    )


def _count_artist_occurrences(artist: DataFrame) -> DataFrame:
    return count_occurrences(artist, ["artist_id", "artist_name"])
