"""Readers for the input tables in a data directory, using their declared schemas."""

import math
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tracklake import schemas
from tracklake.functions import paths
from tracklake.schemas import ALBUM, ARTIST, ENTITIES, SONG, Entity
from tracklake.sources import loose_files
from tracklake.sources.filesystem import FileSystem
from tracklake.sources.loose_files import Reader

SCHEMAS = {
    "playlists": schemas.PLAYLISTS,
    "playlist_fetches": schemas.PLAYLIST_FETCHES,
    "raw_snapshots": schemas.RAW_SNAPSHOTS,
    "staged_files": schemas.STAGED_FILES,
    **{entity.table: entity.table_schema for entity in ENTITIES},
}

# Table name overrides for traced runs, whose data is retained at every pipeline stage.
TRACED_TABLES = {
    "playlist_fetches": "traced_fetches",
    "raw_snapshots": "traced_snapshots",
    "staged_files": "traced_files",
    **{entity.table: f"traced_{entity.table}" for entity in ENTITIES},
}


class _FileSource(NamedTuple):
    """A directory of files that can be read as a table, excluding paths matching ``own_files``."""

    folder: str
    own_files: str
    as_table: Callable[[DataFrame], DataFrame]


_FILE_AREAS = {
    "raw_snapshots": _FileSource(
        f"{paths.RAW_FOLDER}/{paths.PENDING_FOLDER}",
        r"\.parquet$",
        loose_files.as_snapshots,
    ),
    "staged_files": _FileSource(
        paths.STAGING_FOLDER,
        f"/({paths.PROCESSED_LOG}|{paths.UNREADABLE_LOG})/batch=[^/]*/[^/]*$",
        loose_files.as_staged_files,
    ),
}

# Limit each micro-batch or chunk to about one full split per core to process backlogs gradually.
_BYTES_PER_CORE = 128 * 1024 * 1024
# Maximum text size that one task parses and caches. Parsed data can be several times larger.
_MAX_TASK_TEXT_BYTES = 64 * 1024 * 1024
# By default, streams skip files over a week older than the latest one, such as restored backups.
_NO_AGE_LIMIT = "36500d"


class Tables:
    """Batch and streaming access to the tables under ``folder``.

    A table resolves to the Parquet file or directory ``<name>.parquet`` or ``<name>``, so one job
    can read another's output. If neither exists, ``raw_snapshots`` falls back to the pending
    directory and ``staged_files`` to the staging directory. ``places`` overrides stored names.

    Each table's files are listed once, so all queries built on one instance see the same rows.
    """

    def __init__(self, spark: SparkSession, folder: str, **places: str) -> None:
        self._spark = spark
        self._places = places
        self._files = FileSystem(spark, folder)
        self.folder = self._files.absolute(folder)

    @cached_property
    def playlists(self) -> DataFrame:
        return self.scan("playlists")

    @cached_property
    def playlist_fetches(self) -> DataFrame:
        return self.scan("playlist_fetches")

    @cached_property
    def whole_fetches(self) -> DataFrame:
        """``playlist_fetches`` with the merged payload schema, including undeclared fields."""
        declared_df = self.playlist_fetches
        if not declared_df.inputFiles():
            return declared_df
        merged_df = self._spark.read.parquet(
            self.location("playlist_fetches"), mergeSchema=True
        )
        payload_type = merged_df.schema["payload"].dataType
        return merged_df.to(
            schemas.struct(declared_df.drop("payload").schema, payload=payload_type)
        )

    @cached_property
    def raw_snapshots(self) -> DataFrame:
        return self._documents("raw_snapshots")

    @cached_property
    def staged_files(self) -> DataFrame:
        return self._documents("staged_files")

    @cached_property
    def song(self) -> DataFrame:
        return self.scan(SONG.table)

    @cached_property
    def album(self) -> DataFrame:
        return self.scan(ALBUM.table)

    @cached_property
    def artist(self) -> DataFrame:
        return self.scan(ARTIST.table)

    @property
    def warehouse(self) -> dict[Entity, DataFrame]:
        """The three warehouse tables, keyed by entity."""
        return {SONG: self.song, ALBUM: self.album, ARTIST: self.artist}

    def has(self, name: str) -> bool:
        return self.location(name) is not None

    def location(self, name: str) -> str | None:
        """Return the table's path, or ``None`` if it does not exist."""
        stored_name = self._places.get(name, name)
        candidates = [f"{stored_name}.parquet", stored_name]
        if name in _FILE_AREAS:
            candidates.append(_FILE_AREAS[name].folder)
        return next(
            filter(self._files.exists, (f"{self.folder}/{p}" for p in candidates)), None
        )

    def scan(self, name: str, predicate: Column | None = None) -> DataFrame:
        """Read a table, optionally filtering its files with a ``predicate`` on ``_metadata``."""
        return self._read(
            name,
            lambda: self._spark.read,
            lit(True) if predicate is None else predicate,
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        batch_bytes = _BYTES_PER_CORE * self._spark.sparkContext.defaultParallelism
        limits = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": _NO_AGE_LIMIT}
        return self._read(
            name, lambda: self._spark.readStream.options(**limits), lit(True)
        )

    def portions(self, name: str) -> Iterator[DataFrame]:
        """Yield a document table in chunks of files, each about the size of a micro-batch."""
        chunk_bytes = _BYTES_PER_CORE * self._spark.sparkContext.defaultParallelism
        num_chunks = max(
            math.ceil(self._files.size(self._existing(name)) / chunk_bytes), 1
        )
        for chunk_id in range(num_chunks):
            df = self.scan(
                name, pmod(xxhash64("_metadata.file_path"), num_chunks) == chunk_id
            )
            yield repartition_for_parallelism(
                df if chunk_id else self.with_empty_files(name, df), "file_key"
            )

    def with_empty_files(self, name: str, documents: DataFrame) -> DataFrame:
        """Add rows for zero-byte files, which scans skip, if the table is backed by raw files."""
        if (source := self._area(name)) is None:
            return documents
        empty_files_df = loose_files.list_empty_files(
            documents.sparkSession, self.folder, source.folder
        )
        return documents.unionByName(source.as_table(empty_files_df))

    def _documents(self, name: str) -> DataFrame:
        return repartition_for_parallelism(
            self.with_empty_files(name, self.scan(name)), "file_key"
        )

    def _existing(self, name: str) -> str:
        if (location := self.location(name)) is None:
            raise FileNotFoundError(f"{self.folder} holds no table {name}")
        return location

    def _area(self, name: str) -> _FileSource | None:
        source = _FILE_AREAS.get(name)
        return (
            source if source and self._existing(name).endswith(source.folder) else None
        )

    def _read(
        self, name: str, reader_factory: Callable[[], Reader], predicate: Column
    ) -> DataFrame:
        if (source := self._area(name)) is None:
            return self._parquet(reader_factory(), name, predicate)
        files_df = self._loose(source, reader_factory(), predicate)
        if name == "staged_files":
            return files_df
        parquet_df = self._parquet(
            reader_factory().option("pathGlobFilter", "*.parquet"), name, predicate
        )
        return parquet_df.unionByName(files_df)

    def _loose(
        self, source: _FileSource, reader: Reader, predicate: Column
    ) -> DataFrame:
        predicate &= ~col("_metadata.file_path").rlike(source.own_files)
        return source.as_table(
            loose_files.read_files(reader, self.folder, source.folder, predicate)
        )

    def _parquet(self, reader: Reader, name: str, predicate: Column) -> DataFrame:
        location = self._existing(name)
        if isinstance(reader, DataStreamReader) and self._files.is_file(location):
            # Streaming reads require a directory or glob, so convert a single file path to a glob.
            location = f"{location[:-1]}[{location[-1]}]"
        # Streams need a store's batch partition column declared before the first partition exists.
        schema = schemas.struct(SCHEMAS[name], batch=schemas.TEXT)
        df = reader.schema(schema).parquet(location).where(predicate)
        return df.select(*SCHEMAS[name].fieldNames())


def repartition_for_parallelism(documents: DataFrame, key: str) -> DataFrame:
    """Repartition newly read documents if there are fewer partitions than cores.

    Documents compress well, so a few splits can contain a large amount of text to parse. Inputs
    with at least one split per core are returned unchanged, so large inputs are never shuffled.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() >= cores:
        return documents
    return documents.repartition(cores, key)


def get_document_metadata(documents: DataFrame) -> DataFrame:
    """Replace each document's ``body`` with its ``size`` in bytes.

    While the result is cached, Spark reuses it for other calls on the same documents.
    """
    return documents.withColumn("size", octet_length("body")).drop("body")


def get_partition_text_sizes(documents: DataFrame) -> list[int]:
    """Return the text size in bytes of each non-empty partition, or ``[]`` for empty input."""
    sizes_df = (
        get_document_metadata(documents)
        .groupBy(spark_partition_id())
        .agg(F.sum("size"))
    )
    return [size or 0 for _, size in sizes_df.collect()]


def repartition_by_size(
    documents: DataFrame, key: str, partition_sizes: list[int] | None = None
) -> DataFrame:
    """Repartition documents before caching to limit the text size per task.

    Spark sizes splits by compressed bytes and cannot split a row group, so one split can hold
    gigabytes of text. Measure the bodies and shuffle only if a partition exceeds the limit.
    Pass ``partition_sizes`` to reuse an existing result of :func:`get_partition_text_sizes`.
    """
    partition_sizes = (
        get_partition_text_sizes(documents)
        if partition_sizes is None
        else partition_sizes
    )
    max_bytes = max(partition_sizes, default=0)
    total_bytes = sum(partition_sizes)
    if max_bytes <= _MAX_TASK_TEXT_BYTES:
        return documents
    cores = documents.sparkSession.sparkContext.defaultParallelism
    # Hash partitioning is uneven, so target a mean partition size of at most half the limit.
    return documents.repartition(
        cores * math.ceil(2 * total_bytes / _MAX_TASK_TEXT_BYTES / cores), key
    )
