"""The ten dashboard views as persistent catalog views, accessible from other sessions.

A catalog stores views as SQL text, so this module reimplements
:mod:`~tracklake.plans.dashboard.views` in Spark SQL, pre-aggregating duplicate rows before joins.
The views read table paths directly because each session caches the file listings of catalog tables.
New loads are therefore visible in every session without a refresh.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tracklake.functions.tracks import RECENT_DAYS
from tracklake.operators.frames import union_all
from tracklake.operators.joins import WEIGHT
from tracklake.plans.dashboard.views import ARTIST_LIMIT, TOP_SONGS_LIMIT
from tracklake.schemas import ENTITIES
from tracklake.sources.catalog import parquet_source_sql
from tracklake.sources.tables import Tables

_SONG_COUNTS_BY_ARTIST_NAME = f"""
    WITH entries AS (
        SELECT DISTINCT song_id, popularity, artist_id FROM {{song}}
    ), best AS (
        SELECT song_id FROM entries
        ORDER BY popularity DESC NULLS FIRST, song_id NULLS LAST, artist_id NULLS LAST
        LIMIT {TOP_SONGS_LIMIT}
    ), pooled AS (
        SELECT /*+ BROADCAST(best) */ artist_id, count(*) AS copies
        FROM entries SEMI JOIN best USING (song_id) GROUP BY artist_id
    )
    SELECT artist_name, sum(copies * artist_copies) AS song_count
    FROM pooled
    JOIN (SELECT artist_id, artist_name, count(*) AS artist_copies FROM {{artist}} GROUP BY ALL)
        USING (artist_id)
    GROUP BY artist_name
"""

_POPULARITY_DESC_ORDER = "avg_popularity_score DESC NULLS FIRST, artist_name NULLS LAST"

_VIEW_DEFINITIONS = {
    "top_5_artists_view": f"""
        {_SONG_COUNTS_BY_ARTIST_NAME} ORDER BY song_count DESC, artist_name NULLS LAST LIMIT {ARTIST_LIMIT}
    """,
    "bottom_5_artists_view": f"""
        {_SONG_COUNTS_BY_ARTIST_NAME} ORDER BY song_count, artist_name NULLS LAST LIMIT {ARTIST_LIMIT}
    """,
    "album_performance_comparison": """
        SELECT album_id, album_name, total_popularity
        FROM (SELECT DISTINCT album_id, name AS album_name FROM {album})
        JOIN (SELECT album_id, sum(DISTINCT popularity) AS total_popularity
              FROM {song} GROUP BY ALL)
            USING (album_id)
        ORDER BY total_popularity DESC NULLS FIRST, album_id, album_name NULLS LAST
    """,
    "album_release_periods": """
        SELECT release_month, sum(DISTINCT popularity) AS total_popularity
        FROM (SELECT DISTINCT album_id, popularity FROM {song})
        JOIN (SELECT DISTINCT album_id, trunc(release_date, 'month') AS release_month FROM {album})
            USING (album_id)
        GROUP BY release_month ORDER BY release_month NULLS LAST
    """,
    "listener_engagement_heatmap": """
        SELECT date_format(min(song_added), 'EEEE') AS day_of_week,
               sum(popularity) AS total_popularity
        FROM {song} GROUP BY dayofweek(song_added) ORDER BY dayofweek(song_added) NULLS LAST
    """,
    "artist_contributions": """
        SELECT artist_name, count(DISTINCT song_id) AS song_count
        FROM (SELECT DISTINCT artist_id, song_id FROM {song})
        JOIN (SELECT DISTINCT artist_id, artist_name FROM {artist}) USING (artist_id)
        GROUP BY artist_name ORDER BY song_count DESC, artist_name NULLS LAST
    """,
    "song_duration_analysis": """
        SELECT floor(duration_ms / 60000) AS duration_minutes, count(song_id) AS song_count
        FROM {song} GROUP BY ALL ORDER BY duration_minutes NULLS LAST
    """,
    "new_vs_old_songs_performance": f"""
        SELECT if(song_added >= date_sub({{as_of}}, {RECENT_DAYS}), 'New', 'Old') AS song_category,
               avg(popularity) AS avg_popularity, count(DISTINCT song_id) AS song_count
        FROM {{song}} GROUP BY ALL ORDER BY song_category
    """,
    "top_albums_by_total_tracks": """
        SELECT DISTINCT album_id, name AS album_name, total_tracks FROM {album}
        ORDER BY total_tracks DESC NULLS FIRST, album_id NULLS LAST, album_name NULLS LAST
    """,
    "top_bottom_artists": f"""
        WITH songs AS (
            SELECT artist_id, album_id, sum(popularity) AS popularity, count(popularity) AS rated,
                   sum(duration_ms) AS duration_ms, count(duration_ms) AS timed
            FROM {{song}} GROUP BY artist_id, album_id
        ), weighted AS (
            SELECT *, CAST(album_copies AS {WEIGHT}) * artist_copies AS weight
            FROM songs
            JOIN (SELECT album_id, total_tracks, count(*) AS album_copies
                  FROM {{album}} GROUP BY ALL) USING (album_id)
            JOIN (SELECT artist_id, artist_name, count(*) AS artist_copies
                  FROM {{artist}} GROUP BY ALL) USING (artist_id)
        ), metrics AS (
            SELECT artist_name,
                   try_divide(double(sum(weight * popularity)), double(sum(weight * rated)))
                       AS avg_popularity_score,
                   try_divide(double(sum(weight * duration_ms)), 60000D * sum(weight * timed))
                       AS avg_song_duration_min,
                   sum(DISTINCT total_tracks) AS total_tracks_in_album
            FROM weighted GROUP BY artist_name
        )
        (SELECT * FROM metrics ORDER BY {_POPULARITY_DESC_ORDER} LIMIT {ARTIST_LIMIT})
        UNION
        (SELECT * FROM metrics ORDER BY avg_popularity_score NULLS LAST, artist_name NULLS LAST
         LIMIT {ARTIST_LIMIT})
        ORDER BY {_POPULARITY_DESC_ORDER}
    """,
}


def create_views(
    spark: SparkSession, data_dir: str, namespace: str, as_of: date | None = None
) -> None:
    """Create or replace views over the warehouse in ``data_dir``. ``namespace`` must already exist.

    If ``as_of`` is omitted, songs are classified as new relative to the date at query time.
    """
    tables = Tables(spark, data_dir)
    sources = {
        entity.table: parquet_source_sql(tables.location(entity.table))
        for entity in ENTITIES
    }
    as_of_sql = "current_date()" if as_of is None else f"DATE '{as_of.isoformat()}'"
    for name, definition in _VIEW_DEFINITIONS.items():
        query = definition.format(as_of=as_of_sql, **sources)
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}")


def compute_view_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each view's ``row_count`` and the sum of its last column as ``measure_total``."""
    views = {name: spark.table(f"{namespace}.{name}") for name in _VIEW_DEFINITIONS}
    return union_all(
        df.agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            F.sum(df.columns[-1]).alias("measure_total"),
        )
        for name, df in views.items()
    )
