"""Entry points for the ingestion jobs.

Each job reads the tables in ``data_dir`` and writes under ``output_dir``, which defaults to a new
directory in the cluster's shared storage. Reruns on the same ``output_dir`` are incremental. A
backlog is committed in chunks, so an interrupted job loses at most one chunk of work. ``link_key``
names the field of ``external_urls`` that holds the links in the snapshots.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, count, lit

from tracklake.functions.paths import PENDING_FOLDER, RAW_FOLDER
from tracklake.operators import normalize
from tracklake.operators.frames import union_all
from tracklake.operators.joins import broadcast_if_small
from tracklake.operators.staged_records import (
    OnError,
    parse_files,
    explode_record_fields,
)
from tracklake.schemas import ALBUM, ARTIST, LINK_KEY, SONG, Entity
from tracklake.session import run_concurrently
from tracklake.sources.catalog import (
    create_namespace,
    create_or_replace_table,
    namespace_of,
)
from tracklake.sources.loose_files import write_files
from tracklake.sources.scratch import new_scratch_path
from tracklake.sources.store import Store
from tracklake.sources.tables import Tables, repartition_for_parallelism


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the playlists in each raw snapshot with their item counts (null for a failed fetch)."""
    return normalize.explode_playlists(_snapshots(spark, data_dir)).select(
        "snapshot_id",
        "playlist_pos",
        "playlist_name",
        array_size("items").alias("item_count"),
    )


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every track in the raw snapshots with its position, before deduplication."""
    return normalize.explode_items(_snapshots(spark, data_dir))


def normalize_songs(
    spark: SparkSession, data_dir: str, link_key: str = LINK_KEY
) -> DataFrame:
    """Extract one row per song and raw snapshot, keeping the first occurrence."""
    songs = normalize.extract_songs(_snapshots(spark, data_dir, link_key))
    return songs.select("snapshot_id", *SONG.columns)


def normalize_albums(
    spark: SparkSession, data_dir: str, link_key: str = LINK_KEY
) -> DataFrame:
    """Extract one row per album and raw snapshot, with release dates standardised."""
    albums = normalize.extract_albums(_snapshots(spark, data_dir, link_key))
    return albums.select("snapshot_id", *ALBUM.columns)


def normalize_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per credited track artist and raw snapshot."""
    artists = normalize.extract_artists(_snapshots(spark, data_dir))
    return artists.select("snapshot_id", *ARTIST.columns)


def read_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field of the staged files as parsed by the loader, before type casting."""
    return explode_record_fields(parse_files(Tables(spark, data_dir).staged_files))


def create_tables(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Register the warehouse tables in the SQL catalog and return their columns and row counts."""
    tables = Tables(spark, data_dir)
    namespace = namespace or namespace_of(tables.folder)
    create_namespace(spark, namespace, new_scratch_path(spark))

    def register_table(entity: Entity) -> DataFrame:
        qualified_name = f"{namespace}.{entity.table}"
        create_or_replace_table(
            spark, qualified_name, entity.table_schema, tables.location(entity.table)
        )
        table = spark.table(qualified_name)
        return table.agg(
            lit(entity.table).alias("table_name"),
            lit(", ".join(table.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )

    return union_all(map(register_table, tables.warehouse))


def _fetches(tables: Tables) -> DataFrame:
    return repartition_for_parallelism(tables.whole_fetches, "snapshot_id")


def _snapshots(
    spark: SparkSession, data_dir: str, link_key: str = LINK_KEY
) -> DataFrame:
    return normalize.decode_snapshots(Tables(spark, data_dir).raw_snapshots, link_key)
