"""Artist credit counts and collaboration graph metrics.

These use the fetched tracks, which list every artist; the warehouse stores only one per song.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    inline,
    when,
)

from tracklake.functions.payloads import item_fields, item_values
from tracklake.functions.tracks import first_artist_id
from tracklake.operators.frames import drop_null_rows
from tracklake.operators.graph import GroupGraph
from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import materialize


def artist_credits(playlist_fetches: DataFrame) -> DataFrame:
    """Count distinct songs and playlists per credited artist.

    Songs are split into ``own_songs``, where the artist is the album's first, and ``guest_songs``.
    """
    items = item_fields(
        song_id="track.id", artists="track.artists", owners="track.album.artists"
    )
    credits = playlist_fetches.select("playlist_id", inline(items)).select(
        "playlist_id",
        "song_id",
        first_artist_id(col("owners")).alias("owner_id"),
        explode("artists.id").alias("artist_id"),
    )
    song_count = count_distinct("song_id")
    own_count = count_distinct(
        when(col("artist_id") == col("owner_id"), col("song_id"))
    )
    return (
        drop_null_rows(credits, "song_id", "artist_id")
        .groupBy("artist_id")
        .agg(
            song_count.alias("song_count"),
            own_count.alias("own_songs"),
            (song_count - own_count).alias("guest_songs"),
            count_distinct("playlist_id").alias("playlist_count"),
        )
    )


def build_credit_graph(playlist_fetches: DataFrame) -> GroupGraph:
    """Build a graph with an edge between any two artists credited on the same track."""
    credits = playlist_fetches.select(
        explode(item_values("track.artists")).alias("artists")
    )
    artist_ids = array_distinct(array_compact("artists.id"))
    return GroupGraph(
        drop_null_rows(credits, "artists").select(artist_ids.alias("members"))
    )


def find_collaboration_groups(graph: GroupGraph) -> DataFrame:
    """Return each artist's connected component, identified by its smallest artist id."""
    artists = materialize(graph.components())
    groups = artists.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(
        artists.join(graph.degrees(), "node"), groups, "component"
    ).select(
        col("node").alias("artist_id"),
        "group_id",
        "group_size",
        col("degree").alias("collaborators"),
    )


def compute_artist_influence(
    graph: GroupGraph, damping: float = 0.85, iterations: int = 10
) -> DataFrame:
    """Compute each artist's collaborator count and PageRank score."""
    return graph.page_rank(damping, iterations).toDF(
        "artist_id", "collaborators", "influence"
    )
