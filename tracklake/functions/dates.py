"""Date and time expressions. Unparseable strings return null instead of raising an error."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofweek,
    expr,
    get,
    lit,
    regexp_replace,
    trunc,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1)

# The date range of a nanosecond timestamp. Release dates outside it are invalid and would
# break the DataFrame libraries and BI tools that read the warehouse.
EARLIEST_RELEASE = date(1677, 9, 22)
LATEST_RELEASE = date(2262, 4, 11)

_RELEASE_DATE_PATTERN = r"\A\d{4}(-\d{2}(-\d{2})?)?\z"
_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"
)
_MISSING_SECONDS_PATTERN = r"(T\d{2}:\d{2})(?=[Z+-])"


def parse_release_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy``. A missing month or day defaults to 1."""
    day = text.try_cast("date")
    return when(
        text.rlike(_RELEASE_DATE_PATTERN)
        & day.between(EARLIEST_RELEASE, LATEST_RELEASE),
        day,
    )


def parse_added_at(text: Column) -> Column:
    """The UTC time of an ISO 8601 instant such as ``2025-01-03T04:00:00Z``."""
    with_seconds = regexp_replace(text, _MISSING_SECONDS_PATTERN, "$1:00")
    timestamp = coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return when(text.rlike(_TIMESTAMP_PATTERN), to_utc(timestamp))


def to_utc(timestamp: Column) -> Column:
    """Convert a zoned timestamp to UTC, regardless of the session time zone."""
    since_epoch = unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")
    return utc_literal(EPOCH) + since_epoch


def utc_literal(moment: datetime) -> Column:
    """Return ``moment`` as a UTC ``timestamp_ntz`` literal. Naive values are assumed to be UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so every output using it gets the same value."""
    return utc_literal(datetime.now(UTC))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def week_start(moment: Column) -> Column:
    """Return the Monday on or before ``moment``."""
    return trunc(moment.cast("date"), "week")


def month_start(day: Column) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return trunc(day, "month")


def weekday_number(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def weekday_name(number: Column) -> Column:
    """Return the English day name for a :func:`weekday_number`."""
    names = [
        "Sunday",
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
    ]
    return get(lit(names), number)
