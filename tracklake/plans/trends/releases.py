"""Playlist metrics based on the time since a song's release."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, datediff, when

from tracklake.functions.dates import month_start
from tracklake.functions.tracks import RECENT_DAYS
from tracklake.operators.frames import drop_null_rows
from tracklake.operators.joins import count_occurrences, lookup_join
from tracklake.operators.latest import get_current_albums, get_daily_songs


def compare_recent_and_older_releases(
    song: DataFrame, album: DataFrame, days: int = RECENT_DAYS
) -> DataFrame:
    """Return the daily song count and average popularity for each release category.

    A song is Recent if it was released at most ``days`` days before the snapshot date, Older if it
    was released earlier, and Unknown if it has no release date.
    """
    daily_songs = get_daily_songs(song, "album_id", "popularity")
    category = (
        when(col("release_date").isNull(), "Unknown")
        .when(col("release_date") >= date_sub("snapshot_date", days), "Recent")
        .otherwise("Older")
    )
    return (
        lookup_join(
            daily_songs,
            get_current_albums(album, "release_date"),
            "album_id",
            how="left",
        )
        .groupBy("snapshot_date", category.alias("release_category"))
        .agg(count("*").alias("song_count"), avg("popularity").alias("avg_popularity"))
    )


def compute_playlist_lag(song: DataFrame, album: DataFrame) -> DataFrame:
    """Summarize the days from a song's release to its first playlist addition, by month added.

    Percentiles are exact. They are computed from a histogram with one row per lag value, which
    avoids shuffling all of a month's songs into a single task.
    """
    first_additions = (
        drop_null_rows(song, "song_id")
        .groupBy("song_id", "album_id")
        .agg(F.min("song_added").alias("added"))
    )
    releases = album.groupBy("album_id").agg(F.min("release_date").alias("released"))
    lags = (
        lookup_join(first_additions, releases, "album_id", how="left")
        .groupBy("song_id")
        .agg(
            month_start(F.min("added")).alias("added_month"),
            datediff(F.min("added"), F.min("released")).alias("lag"),
        )
    )
    month_window = Window.partitionBy("added_month")
    histogram = count_occurrences(
        drop_null_rows(lags, "lag"), ["added_month", "lag"], "songs"
    ).withColumns(
        {
            "so_far": F.sum("songs").over(month_window.orderBy("lag")),
            "all": F.sum("songs").over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("all") * percent, col("lag")))

    return histogram.groupBy("added_month").agg(
        F.sum("songs").alias("song_count"),
        F.sum(when(col("lag") < 0, col("songs")).otherwise(0)).alias(
            "added_before_release"
        ),
        percentile(50).alias("median_lag_days"),
        percentile(90).alias("p90_lag_days"),
    )
