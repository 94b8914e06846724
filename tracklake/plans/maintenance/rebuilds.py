"""Full-refresh tables, rebuilt from the entire warehouse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    first,
    lag,
    lead,
    lit,
    struct,
    to_date,
    xxhash64,
)

from tracklake.functions.dates import week_start
from tracklake.operators.frames import union_all, drop_null_rows
from tracklake.operators.joins import fits_broadcast, lookup_join
from tracklake.operators.latest import (
    get_current_albums,
    get_current_artists,
    current_songs,
    get_latest_records,
)
from tracklake.operators.runs import merge_runs
from tracklake.schemas import Entity
from tracklake.session import cached
from tracklake.sources.store import Store

_ALBUM_DETAILS = ("name", "release_date", "total_tracks")


def current_catalog(song: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """Return the latest record per song, left-joined to its latest album and artist records."""
    song_columns = ("song_name", "duration_ms", "popularity", "song_added")
    songs = current_songs(song, *song_columns, "album_id", "artist_id")
    with_album = lookup_join(
        songs, get_current_albums(album, *_ALBUM_DETAILS), "album_id", how="left"
    )
    return lookup_join(
        with_album, get_current_artists(artist), "artist_id", how="left"
    ).select(
        "song_id",
        *song_columns,
        "album_id",
        col("name").alias("album_name"),
        "release_date",
        "total_tracks",
        "artist_id",
        "artist_name",
    )


def album_history(album: DataFrame) -> DataFrame:
    """Build the SCD Type 2 album history. Any change, including a revert, starts a new version."""
    observations = get_latest_records(
        drop_null_rows(album, "album_id"), ["album_id", "snapshot_at"], _ALBUM_DETAILS
    ).select(
        "album_id",
        struct(*_ALBUM_DETAILS).alias("details"),
        col("snapshot_at").alias("valid_from"),
        lit(1).alias("observations"),
    )
    versions = merge_runs(
        observations,
        keys=["album_id"],
        start="valid_from",
        block=week_start(col("valid_from")),
        continues=lambda window: col("details").eqNullSafe(lag("details").over(window)),
        totals=[
            first("details").alias("details"),
            F.min("valid_from").alias("valid_from"),
            F.sum("observations").alias("observations"),
        ],
        number="version",
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("album_id").orderBy("version")
    )
    return versions.select(
        "album_id",
        "version",
        "details.*",
        "valid_from",
        valid_to.alias("valid_to"),
        "observations",
    )


def compact(rows: DataFrame, entity: Entity) -> DataFrame:
    """Drop header rows and deduplicate the rest, keeping the earliest ``loaded_at``."""
    dedup_columns = [name for name in rows.columns if name != "loaded_at"]
    records = rows.where(~_is_header(entity))
    return records.groupBy(*dedup_columns).agg(F.min("loaded_at").alias("loaded_at"))


def compact_warehouse(tables: Mapping[Entity, DataFrame], store: Store) -> DataFrame:
    """Write the compacted tables together and report the rows removed per table and day.

    Each table is written as a single batch, so later loads can append their own batches. Compacting
    into the same directory again replaces only the compacted batch.
    """
    batch_paths = {entity: f"{entity.table}/batch=compacted" for entity in tables}
    candidate_snapshots = union_all(
        _find_snapshots_with_duplicates(rows, entity) for entity, rows in tables.items()
    )
    with cached(candidate_snapshots) as candidates:
        compacted = {
            batch_paths[entity]: _compact_candidate_snapshots(rows, entity, candidates)
            for entity, rows in tables.items()
        }
        written = store.replace_all(compacted)

    def tag_rows(rows: DataFrame, entity: Entity, is_input: bool) -> DataFrame:
        return rows.select(
            lit(entity.table).alias("table_name"),
            to_date("snapshot_at").alias("snapshot_date"),
            lit(is_input).alias("is_input"),
            (lit(is_input) & _is_header(entity)).alias("is_header"),
        )

    inputs = [tag_rows(rows, entity, True) for entity, rows in tables.items()]
    outputs = [
        tag_rows(written[batch_paths[entity]], entity, False) for entity in tables
    ]
    input_count = count_if("is_input")
    header_count = count_if("is_header")
    output_count = count_if(~col("is_input"))
    return (
        union_all(inputs + outputs)
        .groupBy("table_name", "snapshot_date")
        .agg(
            input_count.alias("rows_before"),
            header_count.alias("header_rows"),
            (input_count - header_count - output_count).alias("duplicate_rows"),
            output_count.alias("rows_after"),
        )
    )


def _find_snapshots_with_duplicates(rows: DataFrame, entity: Entity) -> DataFrame:
    """Return ``table_name`` and ``suspect_id`` for each snapshot with duplicate record hashes."""
    return (
        rows.where(~_is_header(entity))
        .groupBy("snapshot_id", xxhash64(*rows.drop("loaded_at").columns))
        .count()
        .where(col("count") > 1)
        .select(
            lit(entity.table).alias("table_name"),
            col("snapshot_id").alias("suspect_id"),
        )
        .distinct()
    )


def _compact_candidate_snapshots(
    rows: DataFrame, entity: Entity, candidates: DataFrame
) -> DataFrame:
    """Apply :func:`compact`, shuffling only candidate snapshots if their IDs can be broadcast.

    Duplicates never span snapshots, so the other snapshots only need their header rows dropped.
    Hashes only select candidates for a full comparison, so a collision cannot cause data loss.
    """
    candidate_ids = candidates.where(col("table_name") == entity.table).select(
        "suspect_id"
    )
    if not fits_broadcast(candidate_ids):
        return compact(rows, entity)
    join_condition = col("snapshot_id").eqNullSafe(col("suspect_id"))
    candidate_rows, other_rows = (
        rows.join(broadcast(candidate_ids), join_condition, how)
        for how in ("left_semi", "left_anti")
    )
    return compact(candidate_rows, entity).unionByName(
        other_rows.where(~_is_header(entity))
    )


def _is_header(entity: Entity) -> Column:
    return col(entity.id_column).eqNullSafe(entity.id_column)
