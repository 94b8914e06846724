"""Column expressions derived from track fields."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import current_date, date_sub, floor, get, lit, when

MS_PER_MINUTE = 60_000
RECENT_DAYS = 20


def duration_minutes(duration_ms: Column) -> Column:
    """Convert a duration from milliseconds to fractional minutes."""
    return duration_ms / MS_PER_MINUTE


def duration_bucket(duration_ms: Column) -> Column:
    """Convert a duration from milliseconds to whole minutes, rounding down."""
    return floor(duration_minutes(duration_ms))


def first_artist_id(artists: Column) -> Column:
    """Return the first artist's id, or null if the array is null or empty."""
    return get(artists, 0)["id"]


def label_recency(
    song_added: Column, as_of: date | None = None, days: int = RECENT_DAYS
) -> Column:
    """Label dates on or after ``as_of - days`` as ``New``, and earlier or null dates as ``Old``.

    ``as_of`` defaults to the current date at query execution time.
    """
    reference_date = current_date() if as_of is None else lit(as_of)
    return when(song_added >= date_sub(reference_date, days), "New").otherwise("Old")
