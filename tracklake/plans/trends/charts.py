"""Rankings of songs and artists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    count,
    count_distinct,
    desc,
    max_by,
)

from tracklake.functions.tracks import duration_minutes
from tracklake.operators.frames import drop_null_rows
from tracklake.operators.latest import (
    get_current_artists,
    current_songs,
    get_daily_songs,
)
from tracklake.operators.ranking import rank_descending, top_k, top_k_per_group

CHART_SIZE = 50


def current_top_songs(
    song: DataFrame, artist: DataFrame, n: int = CHART_SIZE
) -> DataFrame:
    """Return the top ``n`` songs by current popularity, with their artists' current names."""
    songs = drop_null_rows(
        current_songs(song, "song_name", "popularity", "artist_id"), "popularity"
    )
    chart = top_k(songs, _chart_order(), n, "chart_rank")
    chart_artists = artist.join(broadcast(chart), "artist_id", "left_semi")
    return (
        chart.join(broadcast(get_current_artists(chart_artists)), "artist_id", "left")
        .select(
            "chart_rank",
            "song_id",
            "song_name",
            "popularity",
            "artist_id",
            "artist_name",
        )
        .orderBy("chart_rank")
    )


def daily_top_artists(
    song: DataFrame, chart_size: int = CHART_SIZE, n: int = 5
) -> DataFrame:
    """Return the ``n`` artists with the most songs in each day's chart."""
    songs = get_daily_songs(
        drop_null_rows(song, "popularity"), "popularity", "artist_id"
    )
    charts = top_k_per_group(
        songs, ["snapshot_date"], _chart_order(), chart_size, "chart_rank"
    )
    artists = (
        drop_null_rows(charts, "artist_id")
        .groupBy("snapshot_date", "artist_id")
        .agg(
            count("*").alias("song_count"),
            F.sum("popularity").alias("total_popularity"),
        )
    )
    order_by = [desc("song_count"), desc("total_popularity"), "artist_id"]
    return top_k_per_group(
        artists, ["snapshot_date"], order_by, n, "artist_rank"
    ).select(
        "snapshot_date", "artist_rank", "artist_id", "song_count", "total_popularity"
    )


def top_songs_per_artist(song: DataFrame, n: int = 3) -> DataFrame:
    """Return each artist's top ``n`` songs by peak popularity, and when they first peaked."""
    peaks = (
        drop_null_rows(song, "artist_id", "song_id", "popularity")
        .groupBy("artist_id", "song_id", "popularity")
        .agg(F.min("snapshot_at").alias("first_at"))
        .groupBy("artist_id", "song_id")
        .agg(
            F.max("popularity").alias("peak_popularity"),
            max_by("first_at", "popularity").alias("peak_at"),
        )
    )
    order_by = [desc("peak_popularity"), "song_id"]
    return top_k_per_group(peaks, ["artist_id"], order_by, n, "song_rank").select(
        "artist_id", "song_rank", "song_id", "peak_popularity", "peak_at"
    )


def compute_artist_performance(song: DataFrame) -> DataFrame:
    """Aggregate current song metrics per artist, and rank artists by average popularity."""
    appearances = song.groupBy("song_id").agg(
        count_distinct("snapshot_id").alias("appearances")
    )
    songs = current_songs(song, "artist_id", "album_id", "popularity", "duration_ms")
    artists = (
        drop_null_rows(songs, "artist_id")
        .join(appearances, "song_id")
        .groupBy("artist_id")
        .agg(
            count("*").alias("song_count"),
            count_distinct("album_id").alias("album_count"),
            avg("popularity").alias("avg_popularity"),
            duration_minutes(avg("duration_ms")).alias("avg_duration_min"),
            F.sum("appearances").alias("appearances"),
        )
    )
    return rank_descending(artists, "avg_popularity", "popularity_rank")


def _chart_order() -> list[Column]:
    return [desc("popularity"), asc("song_id")]
