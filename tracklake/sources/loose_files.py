"""Read and write the individual JSON and CSV files exchanged with other tools.

All files are included, regardless of extension or size. Following Spark's convention, names that
start with a dot or an underscore are ignored, which lets writers hide partially written files.
"""

import posixpath
from collections.abc import Iterator
from functools import cache
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    shiftrightunsigned,
    substr,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tracklake.functions.dates import to_utc
from tracklake.functions.paths import (
    run_id_of,
    extract_run_timestamp,
    run_time_of,
    table_of,
)
from tracklake.sources.filesystem import FileSystem

Reader = DataFrameReader | DataStreamReader

_BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"

# Other tools put timestamps in file names, and Hadoop's local checksum layer fails on colons.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_files(
    reader: Reader, root: str, folder: str, file_filter: Column
) -> DataFrame:
    """Read ``folder`` under the URI ``root`` as ``file_key``, ``modified_at`` and ``body``.

    ``file_filter`` selects files by their ``_metadata``. Spark's file sources skip zero-byte files;
    use :func:`list_empty_files` to find them.
    """
    return _to_file_records(
        _scan_folder(reader, f"{root}/{folder}").where(file_filter), root
    )


def list_empty_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Return the zero-byte files in a folder, with the same schema as :func:`read_files`."""
    scan = _scan_folder(spark.read, f"{root}/{folder}")
    listed_df = spark.createDataFrame(
        pa.table({"uri": pa.array(scan.inputFiles(), pa.string())})
    )

    def normalize_uri(column: str) -> Column:
        """Collapse the slashes after the scheme, which differ between the listing and the scan."""
        return regexp_replace(column, ":/+", ":/")

    scanned_df = scan.select(normalize_uri("_metadata.file_path").alias("place"))
    skipped = listed_df.join(
        scanned_df, normalize_uri("uri") == col("place"), "left_anti"
    ).collect()
    if not skipped:
        return _to_file_records(scan.limit(0), root)
    filesystem = FileSystem(spark, root)
    paths, mtimes = zip(*[filesystem.describe(row.uri) for row in skipped], strict=True)
    empty_files_df = spark.createDataFrame(pa.table({"path": paths, "millis": mtimes}))
    columns = {"modificationTime": timestamp_millis("millis"), "content": lit("")}
    return _to_file_records(empty_files_df.withColumns(columns), root)


def as_snapshots(files: DataFrame) -> DataFrame:
    """Convert file records to the ``raw_snapshots`` schema.

    If a file name does not identify its run, the snapshot ID falls back to a hash of the file key
    and the snapshot time to the file's modification time.
    """
    key = col("file_key")
    return files.select(
        coalesce(run_id_of(key), _hashed_id(key)).alias("snapshot_id"),
        "file_key",
        coalesce(run_time_of(key), "modified_at").alias("snapshot_at"),
        col("modified_at").alias("landed_at"),
        "body",
    )


def as_staged_files(files: DataFrame) -> DataFrame:
    """Convert file records to the ``staged_files`` schema.

    ``snapshot_id`` is null only for files that do not map to a table. If a file name has no run ID,
    one is hashed from its timestamp, which a run's three files share, or otherwise from its key.
    """
    key = col("file_key")
    run_id = coalesce(
        run_id_of(key), _hashed_id(coalesce(extract_run_timestamp(key), key))
    )
    snapshot_id = when(table_of(key).isNotNull(), run_id).alias("snapshot_id")
    return files.select("file_key", snapshot_id, "modified_at", "body")


def write_files(documents: DataFrame, root: str) -> None:
    """Write each ``body`` to a separate file at its ``file_key`` under the URI ``root``.

    Spark's writers choose their own file names, so tasks write through Arrow's file systems. Each
    file is written atomically and existing files are skipped, so retries and reruns are idempotent.
    """
    uri = quote(root.replace("s3a://", "s3://", 1), safe=":/@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = fs.FileSystem.from_uri(uri)
        create_folder = cache(filesystem.create_dir)
        for batch in batches:
            for key, body in zip(batch["file_key"], batch["body"], strict=True):
                parent, name = posixpath.split(f"{folder}/{key}")
                if (
                    filesystem.get_file_info(f"{parent}/{name}").type
                    == fs.FileType.NotFound
                ):
                    temp_path = f"{parent}/_{uuid4().hex}"
                    create_folder(parent)
                    with filesystem.open_output_stream(temp_path) as stream:
                        stream.write(body.as_buffer())
                    filesystem.move(temp_path, f"{parent}/{name}")
            yield batch.select(["file_key"])

    written_df = documents.select("file_key", "body").mapInArrow(
        write_partition, "file_key string"
    )
    written_df.write.format("noop").mode("append").save()


def _hashed_id(text: Column) -> Column:
    return shiftrightunsigned(xxhash64(text), 1)


def _scan_folder(reader: Reader, folder: str) -> DataFrame:
    reader = reader.format("binaryFile").schema(_BINARY_FILES)
    return reader.options(recursiveFileLookup=True, **_RAW_LOCAL_FS_OPTIONS).load(
        folder
    )


def _to_file_records(files: DataFrame, root: str) -> DataFrame:
    return files.select(
        substr("path", lit(len(root) + 2)).alias("file_key"),
        to_utc(col("modificationTime")).alias("modified_at"),
        col("content").cast("string").alias("body"),
    )
