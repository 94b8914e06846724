"""Select the latest row per key from append-only tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    max_by,
    row_number,
    struct,
    to_date,
)

from tracklake.operators.frames import drop_null_rows

# Recency order for warehouse rows. A late-arriving load does not override a newer snapshot.
RECENCY_COLUMNS = ("snapshot_at", "snapshot_id", "loaded_at")


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = RECENCY_COLUMNS,
) -> DataFrame:
    """Return ``keys`` and ``columns`` of the latest row per key by ``order``, preserving nulls.

    Partial aggregation means each task shuffles only one row per key, regardless of skew.
    """
    latest = max_by(struct(*columns), struct(*order))
    return df.groupBy(*keys).agg(latest.alias("newest")).select(*keys, "newest.*")


def current_songs(song: DataFrame, *columns: str) -> DataFrame:
    """Return ``song_id`` and ``columns`` from each song's latest row."""
    return get_latest_records(drop_null_rows(song, "song_id"), ["song_id"], columns)


def get_daily_songs(song: DataFrame, *columns: str) -> DataFrame:
    """Return ``song_id``, ``snapshot_date`` and ``columns`` from each song's latest row per day."""
    dated_songs = drop_null_rows(song, "song_id").withColumn(
        "snapshot_date", to_date("snapshot_at")
    )
    return get_latest_records(dated_songs, ["song_id", "snapshot_date"], columns)


def get_current_albums(album: DataFrame, *columns: str) -> DataFrame:
    """Return ``album_id`` and ``columns`` from each album's latest row."""
    return get_latest_records(drop_null_rows(album, "album_id"), ["album_id"], columns)


def get_current_artists(artist: DataFrame) -> DataFrame:
    """Return ``artist_id`` and ``artist_name`` from each artist's latest row.

    One load can contain two names for an artist; ties are broken by ascending name, nulls last.
    Spark also applies the rank filter before the shuffle, so each task shuffles only one row per
    artist, regardless of skew.
    """
    recency_window = Window.partitionBy("artist_id").orderBy(
        *[desc(name) for name in RECENCY_COLUMNS], asc_nulls_last("artist_name")
    )
    return (
        drop_null_rows(artist, "artist_id")
        .withColumn("place", row_number().over(recency_window))
        .where(col("place") == 1)
        .select("artist_id", "artist_name")
    )
