"""Entry points for the streaming jobs.

Each job streams the tables in ``data_dir`` into ``output_dir`` (by default a new directory in the
cluster's shared storage), then reads back and returns its output. It stops after processing the
available data unless given a trigger ``interval`` such as ``"1 minute"``. Restarting with the same
``output_dir`` resumes from the checkpoint. Jobs that upsert into a table also expose it as a view
in ``namespace``, which defaults to a name derived from ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracklake.operators.frames import union_all
from tracklake.operators.normalize import decode_snapshots
from tracklake.plans.maintenance.rebuilds import current_catalog
from tracklake.plans.modelling.curation import load_or_fit_model, score_snapshots
from tracklake.schemas import ENTITIES, LINK_KEY
from tracklake.sources.keyed_table import KeyedTable
from tracklake.sources.scratch import new_scratch_path
from tracklake.sources.store import Store
from tracklake.sources.tables import Tables
from tracklake.streaming import figures
from tracklake.streaming.incremental import ArtistWindows, SongsWithAlbums
from tracklake.streaming.runner import (
    append_to,
    await_all,
    for_each_batch,
    for_each_document_batch,
    upsert_into,
)


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Track row count, late row count and maximum load delay per table and refresh interval."""
    tables = Tables(spark, data_dir)
    metrics_df = figures.load_monitor(
        {entity: tables.stream(entity.table) for entity in ENTITIES}
    )
    keys = ["table_name", "window_start"]
    table = KeyedTable(
        Store(spark, output_dir), "load_monitor", metrics_df.schema, keys
    )
    return _run_upsert_stream(metrics_df, table, interval, namespace)


def stream_current_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Upsert each song's latest row, peak popularity and first seen time from out-of-order data."""
    songs_df = figures.current_songs(Tables(spark, data_dir).stream("song"))
    table = KeyedTable(
        Store(spark, output_dir), "song_status", songs_df.schema, ["song_id"]
    )
    return _run_upsert_stream(songs_df, table, interval, namespace)


def stream_artist_popularity_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track artist popularity over a 24-hour sliding window, deduplicating reloaded batches."""
    job = ArtistWindows(Store(spark, output_dir))
    input_df = job.arrivals(Tables(spark, data_dir).stream("song"))
    await_all(for_each_batch(input_df, job.add, job.store, "artist_windows", interval))
    return job.read()


def stream_songs_with_albums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the song and album streams, matching each song to its album in the same snapshot."""
    tables = Tables(spark, data_dir)
    job = SongsWithAlbums(Store(spark, output_dir))
    input_df = job.arrivals(tables.stream("song"), tables.stream("album"))
    await_all(
        for_each_batch(input_df, job.add, job.store, "songs_with_albums", interval)
    )
    return job.read()


def stream_score_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Predict the popularity of every song in each incoming snapshot using a saved model.

    A model is trained on the warehouse only if none exists in ``output_dir``.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    model = load_or_fit_model(
        store, lambda: current_catalog(tables.song, tables.album, tables.artist)
    )
    predictions_df = score_snapshots(
        decode_snapshots(tables.stream("raw_snapshots")), model
    )
    await_all(append_to(predictions_df, store, "predictions", interval))
    return store.read("predictions", predictions_df.schema)


def _run_upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    interval: str | None,
    namespace: str | None,
    *upstream_queries: StreamingQuery,
) -> DataFrame:
    await_all(*upstream_queries, upsert_into(aggregated_df, table, interval, namespace))
    table.fold()
    return table.read()
