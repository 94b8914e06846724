"""Normalize raw JSON snapshots into song, album and artist records.

Each snapshot is one row, and duplicates are only removed within a snapshot. Deduplication therefore
operates on the row's arrays, and the whole transform is a scan without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    flatten,
    inline,
    map_entries,
    map_values,
    posexplode,
    when,
)

from tracklake.functions.arrays import first_per_key
from tracklake.functions.dates import parse_added_at, parse_release_date
from tracklake.functions.json_text import decode_document, parse_error_reason
from tracklake.functions.tracks import first_artist_id
from tracklake.schemas import ALBUM, ARTIST, LINK_KEY, SNAPSHOT_TRACE, SONG, Entity

_TRACE_COLUMNS = SNAPSHOT_TRACE.fieldNames()


def decode_snapshots(
    raw_snapshots: DataFrame, link_key: str = LINK_KEY, validated: bool = False
) -> DataFrame:
    """Parse each ``body`` into ``playlists``, or move it to ``unreadable_body`` if parsing fails.

    Set ``validated`` if every body is already known to be a single JSON object.
    """
    return (
        raw_snapshots.withColumn(
            "playlists", decode_document(col("body"), link_key, validated)
        )
        .withColumn("unreadable_body", when(col("playlists").isNull(), col("body")))
        .drop("body")
    )


def unreadable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the decoded snapshots that are not JSON objects, with their body and error reason."""
    body = col("unreadable_body")
    return snapshots.where(body.isNotNull()).select(
        *_TRACE_COLUMNS,
        "file_key",
        parse_error_reason(body).alias("reason"),
        body.alias("body"),
    )


def explode_playlists(snapshots: DataFrame) -> DataFrame:
    """Explode to one row per playlist, with ``playlist_pos``, ``playlist_name`` and ``items``."""
    entries = posexplode(map_entries("playlists")).alias("playlist_pos", "member")
    snapshot_columns = snapshots.drop("playlists", "unreadable_body").columns
    return snapshots.select(*snapshot_columns, entries).select(
        *snapshot_columns,
        "playlist_pos",
        col("member.key").alias("playlist_name"),
        "member.value.items",
    )


def explode_items(snapshots: DataFrame) -> DataFrame:
    """Return one row per item that has a track, with its playlist and position in the document."""
    return (
        explode_playlists(snapshots)
        .select("*", posexplode("items").alias("item_pos", "item"))
        .where(col("item.track").isNotNull())
        .select(
            "snapshot_id",
            "playlist_pos",
            "item_pos",
            "playlist_name",
            col("item.track.id").alias("song_id"),
            "item.track.popularity",
            parse_added_at(col("item.added_at")).alias("added_at"),
        )
    )


def flatten_items(playlists: Column) -> Column:
    """Flatten the items of a snapshot's playlists into one array, in document order."""
    return flatten(array_compact(map_values(playlists)["items"]))


def extract_unique_items(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's first item per track id, as ``added_at`` and ``track``."""
    items = F.filter(
        flatten_items(col("playlists")), lambda item: item["track"].isNotNull()
    )
    unique_items = first_per_key(items, lambda item: item["track"]["id"])
    return snapshots.select(*_TRACE_COLUMNS, inline(unique_items))


def extract_songs(snapshots: DataFrame) -> DataFrame:
    """Return one song per snapshot and track id, credited to the first artist of its album."""
    return extract_unique_items(snapshots).select(
        col("track.id").alias("song_id"),
        col("track.name").alias("song_name"),
        "track.duration_ms",
        col("track.external_urls.web").alias("url"),
        "track.popularity",
        parse_added_at(col("added_at")).alias("song_added"),
        col("track.album.id").alias("album_id"),
        first_artist_id(col("track.album.artists")).alias("artist_id"),
        *_TRACE_COLUMNS,
    )


def extract_albums(snapshots: DataFrame) -> DataFrame:
    """Return one album per snapshot and album id, with its release date standardised."""
    albums = flatten_items(col("playlists"))["track"]["album"]
    return _deduplicate_by_id(snapshots, albums).select(
        col("id").alias("album_id"),
        "name",
        parse_release_date(col("release_date")).alias("release_date"),
        "total_tracks",
        col("external_urls.web").alias("url"),
        *_TRACE_COLUMNS,
    )


def extract_artists(snapshots: DataFrame) -> DataFrame:
    """Return one artist per snapshot and artist id, covering all artists credited on a track."""
    artists = flatten(
        array_compact(flatten_items(col("playlists"))["track"]["artists"])
    )
    return _deduplicate_by_id(snapshots, artists).select(
        col("id").alias("artist_id"),
        col("name").alias("artist_name"),
        col("href").alias("external_url"),
        *_TRACE_COLUMNS,
    )


def extract_entities(snapshots: DataFrame) -> dict[Entity, DataFrame]:
    """Extract song, album and artist records. Cache ``snapshots`` to decode them only once."""
    return {
        SONG: extract_songs(snapshots),
        ALBUM: extract_albums(snapshots),
        ARTIST: extract_artists(snapshots),
    }


def _deduplicate_by_id(snapshots: DataFrame, entries: Column) -> DataFrame:
    unique_entries = first_per_key(array_compact(entries), lambda entry: entry["id"])
    return snapshots.select(*_TRACE_COLUMNS, inline(unique_entries))
