"""Data quality checks for raw snapshots and staged files, before the warehouse load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    greatest,
    lit,
    map_keys,
    map_values,
    md5,
    min_by,
    octet_length,
    sha2,
    struct,
    when,
)

from tracklake.functions.arrays import count_matching
from tracklake.functions.paths import last_path_segment, table_of
from tracklake.operators.frames import drop_null_rows
from tracklake.operators.joins import lookup_join
from tracklake.operators.normalize import flatten_items
from tracklake.sources.scratch import materialize


def snapshot_faults(snapshots: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return a validation status and data quality issue counts for each decoded snapshot.

    Counts are null for ``invalid`` snapshots. ``passthrough_columns`` are included unchanged.
    """
    playlists = col("playlists")
    items = flatten_items(playlists)
    tracks = array_compact(items["track"])
    issue_counts = {
        "failed_playlists": count_matching(
            map_values(playlists), lambda p: p["items"].isNull()
        ),
        "null_tracks": count_matching(items, lambda item: item["track"].isNull()),
        "null_song_ids": count_matching(tracks, lambda track: track["id"].isNull()),
        "no_album_artist": count_matching(
            tracks,
            lambda track: coalesce(array_size(track["album"]["artists"]), lit(0)) == 0,
        ),
    }
    sizes = {
        "playlist_count": array_size(map_keys(playlists)),
        "item_count": array_size(items),
    }
    status = (
        when(col("item_count").isNull(), "invalid")
        .when(col("item_count") == 0, "empty")
        .when(greatest(*issue_counts) > 0, "flawed")
        .otherwise("ok")
    )
    return snapshots.withColumns(sizes | issue_counts).select(
        "snapshot_id",
        status.alias("status"),
        "playlist_count",
        "failed_playlists",
        "item_count",
        "null_tracks",
        "null_song_ids",
        "no_album_artist",
        *passthrough_columns,
    )


def build_file_inventory(staged_files: DataFrame) -> DataFrame:
    """Return each staged file's name, target table (null if unmatched), size and MD5 checksum."""
    file_key = col("file_key")
    return staged_files.select(
        "file_key",
        last_path_segment(file_key).alias("file_name"),
        table_of(file_key).alias("table_name"),
        octet_length("body").cast("long").alias("size_bytes"),
        md5("body").alias("body_md5"),
        "modified_at",
    )


def find_duplicate_files(staged_files: DataFrame) -> DataFrame:
    """Find staged files that duplicate an earlier file for the same table, with the original's key.

    File contents are read once and compared by SHA-256, so only the digests are shuffled.
    """
    files = staged_files.withColumn("table_name", table_of(col("file_key")))
    digests = materialize(
        drop_null_rows(files, "table_name").select(
            "file_key", "table_name", "modified_at", sha2("body", 256).alias("digest")
        )
    )
    duplicate_groups = (
        digests.groupBy("table_name", "digest")
        .agg(
            min_by("file_key", struct("modified_at", "file_key")).alias("original_key"),
            count("*").alias("group_size"),
        )
        .where(col("group_size") > 1)
    )
    return (
        lookup_join(digests, duplicate_groups, "table_name", "digest")
        .where(col("file_key") != col("original_key"))
        .select("file_key", "table_name", "original_key", "group_size")
    )
