"""Entry points for the data quality checks.

Checks that persist their results write a new version under ``output_dir``, which defaults to a new
directory in the cluster's shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators.frames import count_rows_per_frame
from tracklake.operators.normalize import decode_snapshots, unreadable_snapshots
from tracklake.operators.staged_records import (
    OnError,
    extract_records_with_errors,
    file_verdicts,
    parse_files,
)
from tracklake.plans.quality import files, refreshes
from tracklake.plans.quality import tables as table_checks
from tracklake.sources.scratch import materialize
from tracklake.sources.store import Store
from tracklake.sources.tables import Tables


def missed_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each playlist's eight-hour refresh schedule."""
    return refreshes.missed_refreshes(Tables(spark, data_dir).playlist_fetches)


def validate_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count quality issues per raw snapshot, and quarantine snapshots that are not JSON objects."""
    snapshots = decode_snapshots(Tables(spark, data_dir).raw_snapshots)
    quarantine_columns = ("snapshot_at", "file_key", "unreadable_body")
    # A single pass reduces the input to counts and the occasional malformed body, so the
    # materialized result stays small.
    validated = materialize(files.snapshot_faults(snapshots, *quarantine_columns))
    outputs = {
        "snapshot_faults": validated.drop(*quarantine_columns),
        "invalid_snapshots": unreadable_snapshots(validated),
    }
    return Store(spark, output_dir).replace_all(outputs)["snapshot_faults"]


def list_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their target table, size and checksum."""
    return files.build_file_inventory(Tables(spark, data_dir).staged_files)


def duplicate_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate staged files, which would inflate the views if loaded."""
    return files.find_duplicate_files(Tables(spark, data_dir).staged_files)


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log every invalid staged record with its fields, and return error locations and reasons."""
    errors = extract_records_with_errors(
        parse_files(Tables(spark, data_dir).staged_files)
    )
    return (
        Store(spark, output_dir).replace("error_log", errors).drop("is_bad", "fields")
    )


def load_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each staged file's expected load status, row counts and first error location."""
    statuses = file_verdicts(
        parse_files(Tables(spark, data_dir).staged_files), OnError.SKIP_FILE
    )
    return (
        Store(spark, output_dir)
        .replace("file_verdicts", statuses)
        .drop("first_error_reason")
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each warehouse table."""
    warehouse = Tables(spark, data_dir).warehouse
    return count_rows_per_frame(
        {entity.table: df for entity, df in warehouse.items()}, "table_name"
    )


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show ten rows and the row count of each warehouse table, as a post-load smoke test."""
    return table_checks.preview(Tables(spark, data_dir).warehouse)


def daily_record_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the daily load volume of each warehouse table."""
    counts = table_checks.daily_record_counts(Tables(spark, data_dir).warehouse)
    return Store(spark, output_dir).replace("daily_record_counts", counts)


def load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a table's load volume was zero, or unusually low or high."""
    return table_checks.load_alerts(Tables(spark, data_dir).warehouse)


def consistency_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the warehouse's null keys, duplicate keys, loaded header rows and orphan songs."""
    report = table_checks.consistency_report(Tables(spark, data_dir).warehouse)
    return Store(spark, output_dir).replace("consistency_report", report)


def incomplete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that were not fully loaded into all three tables."""
    return table_checks.incomplete_snapshots(Tables(spark, data_dir).warehouse)


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join fan-out of each artist's songs caused by duplicate album and artist rows."""
    tables = Tables(spark, data_dir)
    return table_checks.compute_join_fanout(tables.song, tables.album, tables.artist)


def orphan_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List songs dropped from the views and the model because their album or artist is missing."""
    tables = Tables(spark, data_dir)
    return table_checks.orphan_songs(tables.song, tables.album, tables.artist)


def namesake_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List artists that the views merge under a shared name or split across multiple names."""
    return table_checks.namesake_artists(Tables(spark, data_dir).artist)
