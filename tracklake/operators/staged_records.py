"""Parse staged CSV files into validated, typed records.

Each file is one row, so validation operates on that row's array of records. Loading, with or
without whole-file rejection, is a scan without a shuffle.

A file belongs to one snapshot, unless its header ends with ``snapshot_id`` and ``snapshot_at``.
In these packed files, which the transform writes, each record carries its own values for the two
fields.
"""

from collections.abc import Sequence
from enum import StrEnum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    nullifzero,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tracklake.functions.arrays import count_matching
from tracklake.functions.csv_text import split_fields, split_records, cast_field
from tracklake.functions.paths import run_time_of, staging_prefix, table_of
from tracklake.schemas import ENTITIES, SNAPSHOT_TRACE, TEXT, Entity

# Records are numbered from 1, and the header is record 1.
_FIRST_RECORD_NO = 2

_PACKED_HEADER = r'\A[^\n]*,"?snapshot_id"?,"?snapshot_at"?\n'


class OnError(StrEnum):
    """How to handle a bad record: skip the whole file, or skip only that record."""

    SKIP_FILE = "skip_file"
    CONTINUE = "continue"


def parse_files(
    staged_files: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Parse the staged files of ``entities``, replacing the body with ``table_name``, ``records``.

    Each record after the header has its ``fields``, an ``is_bad`` flag, and the ``reason`` and
    ``column_name`` of any error. A repeated header is always reported as an error, but is not
    flagged as bad in a table with only text columns, where it matches the schema.

    With ``keep_unmatched``, files outside the entities' folders are kept, with null ``records``.
    """
    file_key = col("file_key")
    prefix_filters = {
        entity: file_key.startswith(staging_prefix(entity)) for entity in entities
    }
    raw_records = F.filter(split_records(col("body")), lambda _, position: position > 0)
    records = transform(raw_records, split_fields)
    validated = [
        when(matches, _validate_records(records, entity))
        for entity, matches in prefix_filters.items()
    ]
    metadata = {
        "table_name": table_of(file_key),
        "snapshot_at": coalesce(run_time_of(file_key), "modified_at"),
        "is_packed": col("body").rlike(_PACKED_HEADER),
    }
    files = (
        staged_files
        if keep_unmatched
        else staged_files.where(reduce(or_, prefix_filters.values()))
    )
    return (
        files.withColumns(metadata)
        .withColumn("records", coalesce(*validated))
        .drop("body", "is_packed")
    )


def extract_loadable_records(
    files: DataFrame, entity: Entity, on_error: OnError
) -> DataFrame:
    """Return an entity's typed, loadable records with their record number and file metadata."""
    records = col("records")
    if on_error is OnError.SKIP_FILE:
        records = when(~array_contains(records["is_bad"], True), records)
    typed_columns = [
        cast_field(get("fields", position), field.dataType).alias(field.name)
        for position, field in enumerate(entity.schema)
    ]
    trace_columns = {
        field.name: coalesce(
            get("fields", position).try_cast(field.dataType), field.name
        )
        for position, field in enumerate(SNAPSHOT_TRACE, len(typed_columns))
    }
    return (
        _explode_records(files.where(col("table_name") == entity.table), records)
        .where(~col("is_bad"))
        .withColumns(trace_columns)
        .select(*typed_columns, "record_no", *files.drop("records").columns)
    )


def explode_record_fields(files: DataFrame) -> DataFrame:
    """Return one row per field of each parsed record, with its location and text ``value``."""
    record_keys = ["file_key", "table_name", "record_no"]
    return (
        _explode_records(files, col("records"))
        .select(*record_keys, posexplode("fields").alias("position", "value"))
        .select(*record_keys, (col("position") + 1).alias("field_no"), "value")
    )


def extract_records_with_errors(files: DataFrame) -> DataFrame:
    """Return the parsed records that have an error, with their location, reason and fields."""
    return (
        _explode_records(files, col("records"))
        .where(col("reason").isNotNull())
        .select(
            "file_key",
            "record_no",
            "table_name",
            "reason",
            "column_name",
            "is_bad",
            "fields",
        )
    )


def extract_bad_records(files: DataFrame) -> DataFrame:
    """Return the records from :func:`extract_records_with_errors` that cannot be loaded."""
    return extract_records_with_errors(files).where("is_bad").drop("is_bad")


def file_verdicts(files: DataFrame, on_error: OnError) -> DataFrame:
    """Return the load status, row counts and first error of each parsed file.

    A file with no target table has the status ``stray``.
    """
    is_bad = col("records")["is_bad"]
    first_error_index = nullifzero(array_position(is_bad, True)) - 1
    files_with_counts = files.withColumns(
        {
            "rows_parsed": zeroifnull(array_size("records")).cast("long"),
            "error_count": zeroifnull(count_matching(is_bad, lambda flag: flag)).cast(
                "long"
            ),
        }
    )
    rows_parsed = col("rows_parsed")
    error_count = col("error_count")
    rows_loaded = rows_parsed - error_count
    if on_error is OnError.SKIP_FILE:
        rows_loaded = when(error_count == 0, rows_parsed).otherwise(0)
    status = (
        when(col("table_name").isNull(), "stray")
        .when(rows_parsed == 0, "empty")
        .when(error_count == 0, "loaded")
        .when(rows_loaded == 0, "failed")
        .otherwise("partially_loaded")
    )
    return files_with_counts.select(
        "file_key",
        "table_name",
        status.alias("status"),
        "rows_parsed",
        rows_loaded.alias("rows_loaded"),
        "error_count",
        (first_error_index + _FIRST_RECORD_NO).alias("first_error_record"),
        get("records", first_error_index.cast("int"))["reason"].alias(
            "first_error_reason"
        ),
    )


def _explode_records(files: DataFrame, records: Column) -> DataFrame:
    """Return one row per record with its ``record_no``, or a null record for a file with none.

    With an inner explode, Spark would first check that each array is non-empty, parsing the file
    twice.
    """
    file_columns = [name for name in files.columns if name != "records"]
    exploded = files.select(
        *file_columns, posexplode_outer(records).alias("position", "record")
    )
    record_no = col("position").cast("long") + _FIRST_RECORD_NO
    return exploded.select(*file_columns, record_no.alias("record_no"), "record.*")


def _validate_records(records: Column, entity: Entity) -> Column:
    column_count = len(entity.columns) + when(
        col("is_packed"), len(SNAPSHOT_TRACE)
    ).otherwise(0)

    def check_field_types(fields: Column) -> Column:
        cast_checks = [
            when(
                fields[position].isNotNull()
                & cast_field(fields[position], field.dataType).isNull(),
                field.name,
            )
            for position, field in enumerate(entity.schema)
            if field.dataType != TEXT
        ]
        bad_column = when(
            size(fields) == column_count, coalesce(*cast_checks, lit(None).cast(TEXT))
        )
        return struct(fields.alias("fields"), bad_column.alias("misfit"))

    def classify_record(record: Column) -> Column:
        fields = record["fields"]
        bad_column = record["misfit"]
        is_header = fields == lit(entity.columns)
        has_wrong_field_count = size(fields) != column_count
        reason = (
            when(is_header, "repeated_header")
            .when(has_wrong_field_count, "field_count")
            .when(bad_column.isNotNull(), "bad_value")
        )
        return struct(
            fields.alias("fields"),
            (has_wrong_field_count | bad_column.isNotNull()).alias("is_bad"),
            reason.alias("reason"),
            when(~is_header, bad_column).alias("column_name"),
        )

    return transform(transform(records, check_field_types), classify_record)
