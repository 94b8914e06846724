"""Path naming conventions for raw snapshots and staged batches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    translate,
    when,
)

from tracklake.schemas import ENTITIES, Entity

RAW_FOLDER = "raw_data"
PENDING_FOLDER = "to_process"
ARCHIVE_FOLDER = "processed"
STAGING_FOLDER = "transformed_data"

# Logs that the transform writes alongside its staged output.
PROCESSED_LOG = "processed_snapshots"
UNREADABLE_LOG = "unreadable_snapshots"

_TIMESTAMP_PATTERN = r"(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d)[:_]?(\d\d)[:_]?(\d\d)"


def last_path_segment(path: Column) -> Column:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def run_label(snapshot_at: Column, snapshot_id: Column) -> Column:
    """Build a sortable label like ``20250103T080005_17``. Omits colons, which Hadoop paths reject."""
    timestamp_str = translate(substring(snapshot_at.cast("string"), 1, 19), " -:", "T")
    return concat(timestamp_str, lit("_"), snapshot_id.cast("string"))


def run_time_of(file_key: Column) -> Column:
    """Parse the timestamp in a file name, with or without separators; null if absent."""
    timestamp_str = regexp_extract(last_path_segment(file_key), _TIMESTAMP_PATTERN, 0)
    return regexp_replace(
        timestamp_str, _TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")


def extract_run_timestamp(file_key: Column) -> Column:
    """Extract a file name's timestamp digits, including fractional seconds; null if absent."""
    timestamp_str = regexp_extract(
        last_path_segment(file_key), rf"{_TIMESTAMP_PATTERN}(\.\d+)?", 0
    )
    return nullif(regexp_replace(timestamp_str, r"\D", ""), lit(""))


def run_id_of(file_key: Column) -> Column:
    """Extract the snapshot id from a file name's :func:`run_label`; null if absent."""
    return regexp_extract(
        last_path_segment(file_key), r"\d{8}T\d{6}_(-?\d+)", 1
    ).try_cast("long")


def pending_key(snapshot_at: Column, snapshot_id: Column) -> Column:
    """Build the file key for a raw snapshot that has not been transformed yet."""
    prefix = f"{RAW_FOLDER}/{PENDING_FOLDER}/raw_"
    return concat(lit(prefix), run_label(snapshot_at, snapshot_id), lit(".json"))


def archive_key(file_key: Column) -> Column:
    """Build the file key for an archived snapshot."""
    return concat(lit(f"{RAW_FOLDER}/{ARCHIVE_FOLDER}/"), last_path_segment(file_key))


def staging_prefix(entity: Entity) -> str:
    """Return the key prefix for an entity's staged files."""
    return f"{STAGING_FOLDER}/{entity.folder}/"


def batch_path(entity: Entity, snapshot_at: Column, snapshot_id: Column) -> Column:
    """Build the staging path for one snapshot's ``entity`` records."""
    prefix = f"{staging_prefix(entity)}{entity.label}_transformed_"
    return concat(lit(prefix), run_label(snapshot_at, snapshot_id))


def table_of(file_key: Column) -> Column:
    """Return the target table for a staged file, or null if its prefix matches no entity."""
    return coalesce(
        *[
            when(file_key.startswith(staging_prefix(entity)), entity.table)
            for entity in ENTITIES
        ]
    )
