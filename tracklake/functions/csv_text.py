"""Expressions for parsing staged CSV file contents stored in a column.

Spark's CSV source reads paths rather than columns and exposes neither record numbers nor field
counts. The loader needs both to validate a file and report error locations.

Fields are comma-separated and may be double-quoted. Quoted fields can contain commas, line breaks,
leading or trailing spaces and quotes escaped by doubling. A quote that does not enclose a whole
field is literal text. The patterns are atomic to avoid backtracking and stack growth on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType

from tracklake.schemas import DATE, INT

NULL_WORD = "NULL"

_QUOTED = r'"(?:[^"]+|"")*+"'
_FIELD = rf"(?> *+{_QUOTED} *+(?=[,\r\n]|\z)|[^,\r\n]*)"
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
# Matches a record with every field quoted and no embedded quotes, so ``","`` is always a delimiter.
_SIMPLY_QUOTED = r'\A"[^"]*+"(?:,"[^"]*+")*+\z'

_INT_SHAPE = r"\A[+-]?\d+\z"
_TIME_OF_DAY = r"[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?"
_DATE_SHAPE = rf"\A(?!0000)\d{{4}}-\d{{2}}-\d{{2}}({_TIME_OF_DAY})?\z"


def split_records(body: Column) -> Column:
    """Split a file body into records, including the header and skipping empty lines."""
    return regexp_extract_all(body, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Parse a record's fields. ``NULL`` and unquoted empty fields are null; ``""`` stays empty."""
    fields = when(
        record.contains('"'),
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1),
    ).otherwise(split(record, ","))
    values = transform(fields, lambda field: _parse_field(trim(field)))
    # Fast path for most records from writers that quote every field: one match covers all fields.
    is_simple = record.startswith('"') & record.rlike(_SIMPLY_QUOTED)
    unquoted_fields = split(_strip_quotes(record), '","')
    simple_values = transform(
        unquoted_fields, lambda text: when(text != NULL_WORD, text)
    )
    return when(is_simple, simple_values).otherwise(values)


def _parse_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z")
    return (
        when(field.isin("", NULL_WORD, f'"{NULL_WORD}"'), None)
        .when(is_quoted, replace(_strip_quotes(field), lit('""'), lit('"')))
        .otherwise(field)
    )


def _strip_quotes(text: Column) -> Column:
    return substring(text, 2, length(text) - 2)


def cast_field(text: Column, kind: DataType) -> Column:
    """Cast a field to its column type, or null if invalid. Dates drop any time component."""
    if kind == INT:
        return when(text.rlike(_INT_SHAPE), text.try_cast(INT))
    if kind == DATE:
        return when(text.rlike(_DATE_SHAPE), substring(text, 1, 10).try_cast(DATE))
    return text
