"""The ten dashboard views.

Source tables are not deduplicated: a row loaded in multiple snapshots contributes multiple times to
row counts and averages. Duplicates are applied as weights, so no view materializes its underlying
many-to-many join. Artists are grouped by name, and nulls sort as the largest value.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count_distinct,
    desc,
    desc_nulls_first,
    sum_distinct,
    try_divide,
)

from tracklake.functions.dates import month_start, weekday_name, weekday_number
from tracklake.functions.tracks import (
    RECENT_DAYS,
    duration_bucket,
    duration_minutes,
    label_recency,
)
from tracklake.operators.joins import (
    WEIGHT,
    count_occurrences,
    weighted_join,
    lookup_join,
)

TOP_SONGS_LIMIT = 50
ARTIST_LIMIT = 5


def semi_join_top_songs(song: DataFrame, pool: int = TOP_SONGS_LIMIT) -> DataFrame:
    """Return distinct (song, popularity, artist) entries for songs in the top ``pool`` entries.

    Entries are ranked by popularity, so a song with two popularity values can count twice toward
    the limit. If any entry for a song is within the limit, all of its entries are returned.
    """
    entries = song.select("song_id", "popularity", "artist_id").distinct()
    top_entries = entries.orderBy(
        desc_nulls_first("popularity"),
        asc_nulls_last("song_id"),
        asc_nulls_last("artist_id"),
    ).limit(pool)
    return entries.join(
        broadcast(top_entries.select("song_id")), "song_id", "left_semi"
    )


def top_5_artists_view(
    song: DataFrame,
    artist: DataFrame,
    pool: int = TOP_SONGS_LIMIT,
    n: int = ARTIST_LIMIT,
) -> DataFrame:
    """Return the ``n`` artist names with the most entries among the top songs."""
    counts = _count_songs_by_artist_name(song, artist, pool)
    return counts.orderBy(desc("song_count"), asc_nulls_last("artist_name")).limit(n)


def bottom_5_artists_view(
    song: DataFrame,
    artist: DataFrame,
    pool: int = TOP_SONGS_LIMIT,
    n: int = ARTIST_LIMIT,
) -> DataFrame:
    """Return the ``n`` artist names with the fewest entries (at least one) among the top songs."""
    counts = _count_songs_by_artist_name(song, artist, pool)
    return counts.orderBy(asc("song_count"), asc_nulls_last("artist_name")).limit(n)


def album_performance_comparison(album: DataFrame, song: DataFrame) -> DataFrame:
    """Sum distinct popularity values per album, returning one row per album ID and name."""
    return compute_album_totals(album, song).orderBy(
        desc_nulls_first("total_popularity"), "album_id", asc_nulls_last("album_name")
    )


def compute_album_totals(album: DataFrame, song: DataFrame) -> DataFrame:
    """Return the unsorted rows of :func:`album_performance_comparison`."""
    album_names = album.select("album_id", col("name").alias("album_name")).distinct()
    totals = song.groupBy("album_id").agg(
        sum_distinct("popularity").alias("total_popularity")
    )
    return album_names.join(totals, "album_id")


def album_release_periods(album: DataFrame, song: DataFrame) -> DataFrame:
    """Sum distinct song popularity values by album release month."""
    release_months = album.select(
        "album_id", month_start(col("release_date")).alias("release_month")
    )
    popularity_scores = song.select("album_id", "popularity")
    return (
        lookup_join(popularity_scores.distinct(), release_months.distinct(), "album_id")
        .groupBy("release_month")
        .agg(sum_distinct("popularity").alias("total_popularity"))
        .orderBy(asc_nulls_last("release_month"))
    )


def listener_engagement_heatmap(song: DataFrame) -> DataFrame:
    """Sum popularity by the weekday on which songs were added, ordered Sunday to Saturday."""
    return (
        song.groupBy(weekday_number(col("song_added")).alias("weekday"))
        .agg(F.sum("popularity").alias("total_popularity"))
        .orderBy(asc_nulls_last("weekday"))
        .select(weekday_name(col("weekday")).alias("day_of_week"), "total_popularity")
    )


def artist_contributions(song: DataFrame, artist: DataFrame) -> DataFrame:
    """Count distinct songs per artist name, ordered by descending count."""
    artist_songs = song.select("artist_id", "song_id").distinct()
    artist_names = artist.select("artist_id", "artist_name").distinct()
    return (
        lookup_join(artist_songs, artist_names, "artist_id")
        .groupBy("artist_name")
        .agg(count_distinct("song_id").alias("song_count"))
        .orderBy(desc("song_count"), asc_nulls_last("artist_name"))
    )


def song_duration_analysis(song: DataFrame) -> DataFrame:
    """Count song rows per one-minute duration bucket."""
    return (
        song.groupBy(duration_bucket(col("duration_ms")).alias("duration_minutes"))
        .agg(F.count("song_id").alias("song_count"))
        .orderBy(asc_nulls_last("duration_minutes"))
    )


def new_vs_old_songs_performance(
    song: DataFrame, as_of: date | None = None, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Compare mean popularity and count of songs added in the last ``lookback_days`` vs. others."""
    return (
        song.groupBy(
            label_recency(col("song_added"), as_of, lookback_days).alias(
                "song_category"
            )
        )
        .agg(
            avg("popularity").alias("avg_popularity"),
            count_distinct("song_id").alias("song_count"),
        )
        .orderBy("song_category")
    )


def top_albums_by_total_tracks(album: DataFrame) -> DataFrame:
    """Return all albums ordered by descending track count."""
    return (
        album.select("album_id", col("name").alias("album_name"), "total_tracks")
        .distinct()
        .orderBy(
            desc_nulls_first("total_tracks"),
            asc_nulls_last("album_id"),
            asc_nulls_last("album_name"),
        )
    )


def top_bottom_artists(
    song: DataFrame, album: DataFrame, artist: DataFrame, n: int = ARTIST_LIMIT
) -> DataFrame:
    """Return metrics for the top ``n`` and bottom ``n`` artists by descending mean popularity."""
    metrics = compute_artist_metrics(song, album, artist)
    top_n = metrics.orderBy(*popularity_desc_order()).limit(n)
    bottom_n = metrics.orderBy(*popularity_asc_order()).limit(n)
    return top_n.union(bottom_n).distinct().orderBy(*popularity_desc_order())


def compute_artist_metrics(
    song: DataFrame, album: DataFrame, artist: DataFrame
) -> DataFrame:
    """Compute mean popularity, mean duration and the sum of distinct track counts per artist name.

    The means match those of the three-way join: each song row is weighted by its album's row count
    multiplied by its artist's row count.
    """
    song_totals = song.groupBy("artist_id", "album_id").agg(
        F.sum("popularity").alias("popularity_sum"),
        F.count("popularity").alias("popularity_count"),
        F.sum("duration_ms").alias("duration_sum"),
        F.count("duration_ms").alias("duration_count"),
    )
    album_counts = count_occurrences(
        album, ["album_id", "total_tracks"], "album_copies"
    )
    artist_counts = count_occurrences(
        artist, ["artist_id", "artist_name"], "artist_copies"
    )
    weight = col("album_copies").cast(WEIGHT) * col("artist_copies")

    def weighted_mean(measure: str) -> Column:
        total, count = (
            F.sum(weight * col(f"{measure}_{suffix}")) for suffix in ("sum", "count")
        )
        return try_divide(total.cast("double"), count.cast("double"))

    return (
        lookup_join(
            lookup_join(song_totals, album_counts, "album_id"),
            artist_counts,
            "artist_id",
        )
        .groupBy("artist_name")
        .agg(
            weighted_mean("popularity").alias("avg_popularity_score"),
            duration_minutes(weighted_mean("duration")).alias("avg_song_duration_min"),
            sum_distinct("total_tracks").alias("total_tracks_in_album"),
        )
    )


def popularity_desc_order() -> list[Column]:
    """Return sort keys that order :func:`compute_artist_metrics` rows by descending popularity."""
    return [desc_nulls_first("avg_popularity_score"), asc_nulls_last("artist_name")]


def popularity_asc_order() -> list[Column]:
    """Return sort keys that order :func:`compute_artist_metrics` rows by ascending popularity."""
    return [asc_nulls_last("avg_popularity_score"), asc_nulls_last("artist_name")]


def _count_songs_by_artist_name(
    song: DataFrame, artist: DataFrame, pool: int
) -> DataFrame:
    entry_counts = count_occurrences(semi_join_top_songs(song, pool), ["artist_id"])
    # The top songs have few artists, so broadcast their IDs and filter before aggregating.
    top_song_artists = artist.join(
        broadcast(entry_counts.select("artist_id")), "artist_id", "left_semi"
    )
    return (
        weighted_join(
            entry_counts,
            count_occurrences(top_song_artists, ["artist_id", "artist_name"]),
            "artist_id",
        )
        .groupBy("artist_name")
        .agg(F.sum("copies").cast("long").alias("song_count"))
    )
