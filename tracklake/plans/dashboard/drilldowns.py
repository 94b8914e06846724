"""Precomputed aggregates and rankings for dashboard filters and drill-downs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    month,
    try_divide,
    year,
    zeroifnull,
)

from tracklake.functions.dates import weekday_name, weekday_number
from tracklake.functions.tracks import duration_bucket, label_recency
from tracklake.operators.frames import union_all
from tracklake.operators.latest import get_current_albums, current_songs
from tracklake.operators.ranking import number_rows
from tracklake.plans.dashboard.views import (
    compute_artist_metrics,
    popularity_desc_order,
    popularity_asc_order,
)


def compute_slicer_totals(song: DataFrame, as_of: date | None = None) -> DataFrame:
    """Aggregate song measures for every combination of recency, weekday added and duration.

    Unfiltered dimensions are labeled ``All``. Rows are pre-aggregated to one per song and
    combination because the cube expands each input row into eight.
    """
    song_added = col("song_added")
    pre_aggregated = song.groupBy(
        "song_id",
        label_recency(song_added, as_of).alias("song_category"),
        weekday_number(song_added).alias("weekday"),
        duration_bucket(col("duration_ms")).alias("minutes"),
    ).agg(
        count("*").alias("rows"),
        F.sum("popularity").alias("popularity_sum"),
        count("popularity").alias("popularity_count"),
    )
    labels = {
        "day_of_week": coalesce(weekday_name(col("weekday")), lit("Unknown")),
        "duration_minutes": coalesce(col("minutes").cast("string"), lit("Unknown")),
    }
    dimensions = ["song_category", *labels]
    return (
        pre_aggregated.withColumns(labels)
        .cube(*dimensions)
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("song_id").alias("song_count"),
            _mean_popularity(),
        )
        .fillna("All", dimensions)
    )


def release_drilldown(song: DataFrame, album: DataFrame) -> DataFrame:
    """Roll up current album and song counts and mean popularity by release month, year and total."""
    album_totals = (
        current_songs(song, "album_id", "popularity")
        .groupBy("album_id")
        .agg(
            count("*").alias("songs"),
            F.sum("popularity").alias("popularity_sum"),
            count("popularity").alias("popularity_count"),
        )
    )
    monthly_totals = (
        album_totals.join(get_current_albums(album, "release_date"), "album_id")
        .groupBy(
            year("release_date").alias("release_year"),
            month("release_date").alias("release_month"),
        )
        .agg(
            count("*").alias("albums"),
            *[
                F.sum(name).alias(name)
                for name in ("songs", "popularity_sum", "popularity_count")
            ],
        )
    )

    def aggregate_level(level_name: str, *group_keys: str) -> DataFrame:
        totals = monthly_totals.groupBy(*group_keys).agg(
            zeroifnull(F.sum("albums")).alias("album_count"),
            zeroifnull(F.sum("songs")).alias("song_count"),
            _mean_popularity(),
        )
        period_columns = [
            (col(period) if period in group_keys else lit(None).cast("int")).alias(
                period
            )
            for period in ("release_year", "release_month")
        ]
        measures = ["album_count", "song_count", "avg_popularity"]
        return totals.select(lit(level_name).alias("level"), *period_columns, *measures)

    # Union the levels explicitly because rollup() omits the grand total row on empty input.
    return union_all(
        [
            aggregate_level("all"),
            aggregate_level("year", "release_year"),
            aggregate_level("month", "release_year", "release_month"),
        ]
    )


def rank_artists_by_popularity(
    song: DataFrame, album: DataFrame, artist: DataFrame
) -> DataFrame:
    """Return metrics per artist name with descending and ascending popularity ranks."""
    ranked_desc = number_rows(
        compute_artist_metrics(song, album, artist),
        popularity_desc_order(),
        "popularity_rank_top",
    )
    return number_rows(ranked_desc, popularity_asc_order(), "popularity_rank_bottom")


def _mean_popularity() -> Column:
    return try_divide(F.sum("popularity_sum"), F.sum("popularity_count")).alias(
        "avg_popularity"
    )
