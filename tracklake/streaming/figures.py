"""Streaming aggregations over warehouse rows.

State holds one entry per song, artist or interval rather than per row, and results do not depend
on arrival order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    struct,
    window,
)

from tracklake.functions.dates import seconds_between
from tracklake.operators.frames import union_all, drop_null_rows
from tracklake.operators.latest import RECENCY_COLUMNS
from tracklake.schemas import Entity

REFRESH_INTERVAL = "8 hours"
LATE_AFTER_SECONDS = 3600


def load_monitor(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Compute row count, late row count and maximum load delay per table and refresh interval."""
    delay = floor(seconds_between(col("snapshot_at"), col("loaded_at"))).cast("long")
    loads_df = union_all(
        df.select(
            lit(entity.table).alias("table_name"), "snapshot_at", delay.alias("delay")
        )
        for entity, df in tables.items()
    )
    return (
        loads_df.groupBy("table_name", window("snapshot_at", REFRESH_INTERVAL))
        .agg(
            col("window.start").alias("window_start"),
            count("*").alias("row_count"),
            count_if(col("delay") > LATE_AFTER_SECONDS).alias("late_rows"),
            F.max("delay").alias("max_delay_seconds"),
        )
        .drop("window")
    )


def current_songs(song_df: DataFrame) -> DataFrame:
    """Return each song's latest name and popularity, peak popularity, and first/last seen times."""
    latest_values = max_by(struct("song_name", "popularity"), struct(*RECENCY_COLUMNS))
    return (
        drop_null_rows(song_df, "song_id")
        .groupBy("song_id")
        .agg(
            latest_values.alias("newest"),
            F.max("popularity").alias("peak_popularity"),
            F.min("snapshot_at").alias("first_seen_at"),
            F.max("snapshot_at").alias("last_seen_at"),
        )
        .select(
            "song_id", "newest.*", "peak_popularity", "first_seen_at", "last_seen_at"
        )
    )


def artist_figures(song_df: DataFrame, artist_df: DataFrame) -> DataFrame:
    """Compute song row count, distinct song count and mean popularity for artists in both tables.

    Song rows, distinct artist-song pairs and artist rows are unioned and aggregated by artist. This
    avoids buffering rows in a stream-stream join, and duplicate artist rows cause no fan-out.
    """
    song_rows_df = song_df.select(
        "artist_id", "popularity", lit(True).alias("song_row")
    )
    distinct_songs_df = song_df.select("artist_id", "song_id").dropDuplicates()
    artist_rows_df = artist_df.select("artist_id", lit(True).alias("artist_row"))
    events_df = song_rows_df.unionByName(
        distinct_songs_df, allowMissingColumns=True
    ).unionByName(artist_rows_df, allowMissingColumns=True)
    return (
        drop_null_rows(events_df, "artist_id")
        .groupBy("artist_id")
        .agg(
            count("song_row").alias("song_rows"),
            count("song_id").alias("song_count"),
            avg("popularity").alias("avg_popularity"),
            count("artist_row").alias("artist_rows"),
        )
        .where((col("song_rows") > 0) & (col("artist_rows") > 0))
        .drop("artist_rows")
    )
