"""Helpers for running streaming queries that write to a store.

Each query's checkpoint is saved in its store to keep progress and output together. With a trigger
``interval`` such as ``"1 minute"``, a query runs until stopped; without one, it processes the
available data and terminates.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tracklake.operators.joins import deduplicate_by_key
from tracklake.sources.keyed_table import KeyedTable
from tracklake.sources.store import Store, batch_name
from tracklake.sources.tables import (
    Tables,
    get_document_metadata,
    repartition_for_parallelism,
)

# Without watermarks, state grows with the key count, so keep it on disk with changelog checkpoints.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 1

_DOCUMENT_KEYS = {"raw_snapshots": "snapshot_id", "staged_files": "file_key"}


def for_each_document_batch(
    tables: Tables,
    table_name: str,
    handler: Callable[[DataFrame], None],
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate each micro-batch of a document table by key and pass it to ``handler``.

    ``handler`` must skip documents it has already processed, so that micro-batch replays and
    duplicate deliveries are idempotent. Each data directory has its own checkpoint, so one store
    can ingest from several directories.
    """
    key = _DOCUMENT_KEYS[table_name]

    def handle_batch(batch_df: DataFrame, _: int) -> None:
        # Spark cannot prune a micro-batch's columns, so every scan reads every body. If the batch
        # reaches ``handler`` unchanged, this cached metadata is reused for ledger keys and sizes.
        metadata_df = get_document_metadata(batch_df).persist()
        try:
            duplicate_keys_df = (
                metadata_df.groupBy(key).count().where("count > 1").select(key)
            )
            documents = deduplicate_by_key(
                repartition_for_parallelism(batch_df, key), key, duplicate_keys_df
            )
            handler(tables.with_empty_files(table_name, documents))
        finally:
            metadata_df.unpersist()

    checkpoint_name = f"{table_name}_{sha256(tables.folder.encode()).hexdigest()[:16]}"
    writer = tables.stream(table_name).writeStream.foreachBatch(handle_batch)
    return _start_query(writer, store, checkpoint_name, interval)


def for_each_batch(
    df: DataFrame,
    commit: Callable[[DataFrame, str], None],
    store: Store,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``commit``, skipping committed batches.

    ``commit`` must write to ``store`` under the batch name it receives.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_name(name, batch_id)
        if store.has_batch(batch):
            # A replayed micro-batch must still run, or its state would not be saved.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit(batch_df, batch)

    writer = df.writeStream.outputMode("update").foreachBatch(handle_batch)
    return _start_query(writer, store, name, interval)


def upsert_into(
    aggregated_df: DataFrame,
    table: KeyedTable,
    interval: str | None,
    namespace: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``table`` and expose it as a view in ``namespace``."""

    def upsert_batch(batch_df: DataFrame, batch: str) -> None:
        is_first_write = not table.exists()
        table.upsert_lazily(batch_df, batch)
        if is_first_write:
            table.create_view(namespace)

    if table.exists():
        table.create_view(namespace)
    return for_each_batch(
        aggregated_df, upsert_batch, table.store, table.name, interval
    )


def append_to(
    df: DataFrame, store: Store, dataset: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet dataset using Spark's built-in exactly-once file sink."""
    writer = df.writeStream.format("parquet").option("path", store.path(dataset))
    return _start_query(writer, store, dataset, interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", store.path(f"_streams/{name}")
    )
    with _use_rocksdb_state_store(store.spark):
        return writer.start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults to unset session configs. Queries copy them at startup."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
