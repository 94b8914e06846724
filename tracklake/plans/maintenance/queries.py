"""Entry points for the warehouse maintenance jobs.

Each job writes under ``output_dir``, which defaults to a new directory in the cluster's shared
storage. A job with a ``cutoff`` merges the rows loaded at or after that time. If its table does not
exist yet, it is first initialized from the earlier rows. Without a cutoff, the job resumes from the
watermark of its last run.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tracklake.functions.dates import EPOCH, utc_literal
from tracklake.plans.maintenance import rebuilds
from tracklake.plans.maintenance.merges import (
    AlbumDimension,
    AlbumPerformance,
    CurrentSongs,
    LoadProgress,
)
from tracklake.schemas import ALBUM, SONG
from tracklake.sources.scratch import materialize
from tracklake.sources.store import Store
from tracklake.sources.tables import Tables


def upsert_current_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Merge newly loaded rows into a table with one current row per song."""
    song = Tables(spark, data_dir).song
    target = CurrentSongs(Store(spark, output_dir))
    progress = LoadProgress(target.table)
    is_new = _loaded_since(cutoff or progress.resume_from())
    target.initialize(song.where(~is_new))
    target.merge(song.where(is_new))
    progress.record(song.where(is_new))
    return target.table.read().select(*SONG.columns, "snapshot_at", "action")


def merge_staged_albums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert records from the staged album files into the album dimension table."""
    tables = Tables(spark, data_dir)
    target = AlbumDimension(Store(spark, output_dir))
    target.initialize(tables.album)
    target.merge_files(tables.portions("staged_files"))
    return target.table.read().select(*ALBUM.columns, "action")


def incremental_album_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh the materialized album performance view from newly loaded rows."""
    tables = Tables(spark, data_dir)
    view = AlbumPerformance(Store(spark, output_dir))
    progress = LoadProgress(view.table)
    is_new = _loaded_since(cutoff or progress.resume_from())
    if not view.table.exists():
        view.refresh(tables.album.where(~is_new), tables.song.where(~is_new))
    previous = materialize(view.table.read())
    view.refresh(tables.album.where(is_new), tables.song.where(is_new))
    progress.record(tables.album.where(is_new), tables.song.where(is_new))
    return view.compared_with(previous)


def current_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized table of current songs with their current album and artist."""
    tables = Tables(spark, data_dir)
    catalog = rebuilds.current_catalog(tables.song, tables.album, tables.artist)
    return Store(spark, output_dir).replace("current_catalog", catalog)


def album_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 album history, capturing renames, date corrections and added tracks."""
    history = rebuilds.album_history(Tables(spark, data_dir).album)
    return Store(spark, output_dir).replace("album_history", history)


def compact_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the warehouse without duplicate loads or header rows loaded as data."""
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    if store.folder == tables.folder:
        raise ValueError(
            "the compacted copy needs another folder than the warehouse itself"
        )
    return rebuilds.compact_warehouse(tables.warehouse, store)


def _loaded_since(cutoff: datetime | None) -> Column:
    return col("loaded_at") >= utc_literal(cutoff or EPOCH)
