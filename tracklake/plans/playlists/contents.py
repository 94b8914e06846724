"""Playlist contents: items, summary statistics and overlap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    flatten,
    inline,
    struct,
    transform,
    try_divide,
    when,
)

from tracklake.functions.arrays import array_sum
from tracklake.functions.dates import parse_added_at
from tracklake.functions.payloads import has_items, item_values
from tracklake.functions.tracks import duration_minutes, first_artist_id
from tracklake.operators.latest import get_latest_records
from tracklake.operators.similarity import find_similar_sets

FETCH_ORDER = ("fetched_at", "fetch_id")


def get_latest_successful_fetches(
    playlist_fetches: DataFrame, keys: Sequence[str], **columns: Column
) -> DataFrame:
    """Return the timestamp, id and ``columns`` of the latest fetch with items, per ``keys``."""
    successful_fetches = playlist_fetches.where(has_items()).withColumns(columns)
    return get_latest_records(
        successful_fetches, keys, [*FETCH_ORDER, *columns], order=FETCH_ORDER
    )


def playlist_items(playlist_fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches by id and explode them to one row per track, with its position."""

    def project_item(item: Column, position: Column) -> Column:
        track = item["track"]
        fields = struct(
            position.alias("item_pos"),
            track["id"].alias("song_id"),
            track["popularity"].alias("popularity"),
            track["album"]["id"].alias("album_id"),
            first_artist_id(track["album"]["artists"]).alias("artist_id"),
            item["added_at"].alias("added_at"),
        )
        return when(track.isNotNull(), fields)

    items = array_compact(transform("payload.items", project_item))
    return (
        playlist_fetches.select(
            "fetch_id", "snapshot_id", "playlist_id", items.alias("items")
        )
        .dropDuplicates(["fetch_id"])
        .select("*", inline("items"))
        .select(
            "fetch_id",
            "item_pos",
            "snapshot_id",
            "playlist_id",
            "song_id",
            "popularity",
            "album_id",
            "artist_id",
            parse_added_at(col("added_at")).alias("added_at"),
        )
    )


def playlist_profile(playlists: DataFrame, playlist_fetches: DataFrame) -> DataFrame:
    """Return each playlist's current track count, artist count, duration and mean popularity.

    Metrics are computed with array functions within each fetch row to avoid shuffling payloads.
    """

    def count_non_null(values: Column) -> Column:
        return array_size(array_compact(values)).cast("long")

    artist_ids = flatten(array_compact(item_values("track.artists")))["id"]
    popularity = item_values("track.popularity")
    profiles = get_latest_successful_fetches(
        playlist_fetches,
        ["playlist_id"],
        track_count=count_non_null(item_values("track")),
        artist_count=count_non_null(array_distinct(artist_ids)),
        total_minutes=duration_minutes(array_sum(item_values("track.duration_ms"))),
        avg_popularity=try_divide(array_sum(popularity), count_non_null(popularity)),
    )
    return (
        playlists.select("playlist_id", "feed_id", "playlist_name")
        .join(profiles.drop("fetch_id"), "playlist_id", "left")
        .fillna(0, ["track_count", "artist_count"])
    )


def compute_playlist_overlap(
    playlist_fetches: DataFrame, min_jaccard: float = 0.1
) -> DataFrame:
    """Return playlist pairs whose current song sets have Jaccard similarity >= ``min_jaccard``."""
    song_ids = array_distinct(array_compact(item_values("track.id")))
    song_sets = get_latest_successful_fetches(
        playlist_fetches, ["playlist_id"], members=song_ids
    )
    return find_similar_sets(
        song_sets.withColumnRenamed("playlist_id", "id"), min_jaccard
    ).toDF("playlist_a", "playlist_b", "shared_songs", "union_songs", "jaccard")
