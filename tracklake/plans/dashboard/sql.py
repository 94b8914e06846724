"""Reference implementations of the dashboard queries in DuckDB SQL, using explicit joins."""

from tracklake.operators.sql import CURRENT_ALBUMS, CURRENT_SONGS

_SONG_CATEGORY = (
    "CASE WHEN song_added >= DATE '2025-01-26' - 20 THEN 'New' ELSE 'Old' END"
)

SEMI_JOIN_TOP_SONGS = """
WITH placed AS (
    SELECT song_id, popularity, artist_id, row_number() OVER (
        ORDER BY popularity DESC NULLS FIRST, song_id NULLS LAST, artist_id NULLS LAST) AS place
    FROM song GROUP BY song_id, popularity, artist_id
)
SELECT * EXCLUDE (place) FROM placed WHERE song_id IS NOT NULL
QUALIFY min(place) OVER (PARTITION BY song_id) <= 50
"""

_SONG_COUNTS_BY_ARTIST_NAME = f"""
SELECT artist_name, count(*) AS song_count
FROM ({SEMI_JOIN_TOP_SONGS}) JOIN artist USING (artist_id) GROUP BY ALL
"""

TOP_5_ARTISTS_VIEW = f"{_SONG_COUNTS_BY_ARTIST_NAME} ORDER BY song_count DESC, artist_name NULLS LAST LIMIT 5"

BOTTOM_5_ARTISTS_VIEW = (
    f"{_SONG_COUNTS_BY_ARTIST_NAME} ORDER BY song_count, artist_name NULLS LAST LIMIT 5"
)

ALBUM_PERFORMANCE_COMPARISON = """
SELECT album_id, name AS album_name, sum(DISTINCT popularity)::BIGINT AS total_popularity
FROM album JOIN song USING (album_id) GROUP BY ALL
"""

ALBUM_RELEASE_PERIODS = """
SELECT date_trunc('month', release_date)::DATE AS release_month,
       sum(DISTINCT popularity)::BIGINT AS total_popularity
FROM album JOIN song USING (album_id) GROUP BY ALL
"""

LISTENER_ENGAGEMENT_HEATMAP = """
SELECT dayname(song_added) AS day_of_week, sum(popularity)::BIGINT AS total_popularity
FROM song GROUP BY ALL
"""

ARTIST_CONTRIBUTIONS = """
SELECT artist_name, count(DISTINCT song_id) AS song_count
FROM song JOIN artist USING (artist_id) GROUP BY ALL
"""

SONG_DURATION_ANALYSIS = """
SELECT floor(duration_ms / 60000)::BIGINT AS duration_minutes, count(song_id) AS song_count
FROM song GROUP BY ALL
"""

NEW_VS_OLD_SONGS_PERFORMANCE = f"""
SELECT {_SONG_CATEGORY} AS song_category, avg(popularity) AS avg_popularity,
       count(DISTINCT song_id) AS song_count
FROM song GROUP BY ALL
"""

TOP_ALBUMS_BY_TOTAL_TRACKS = (
    "SELECT DISTINCT album_id, name AS album_name, total_tracks FROM album"
)

# Pre-aggregate duplicate artist rows; joining them directly would produce billions of rows.
RANK_BOTH_ENDS = """
SELECT *,
       row_number() OVER (ORDER BY avg_popularity_score DESC NULLS FIRST, artist_name NULLS LAST)
           AS popularity_rank_top,
       row_number() OVER (ORDER BY avg_popularity_score NULLS LAST, artist_name NULLS LAST)
           AS popularity_rank_bottom
FROM (SELECT artist_name, weighted_avg(popularity, copies) AS avg_popularity_score,
             weighted_avg(duration_ms, copies) / 60000 AS avg_song_duration_min,
             sum(DISTINCT total_tracks)::BIGINT AS total_tracks_in_album
      FROM song JOIN album USING (album_id)
      JOIN (SELECT artist_id, artist_name, count(*) AS copies FROM artist GROUP BY ALL)
          USING (artist_id)
      GROUP BY artist_name)
"""

TOP_BOTTOM_ARTISTS = f"""
SELECT * EXCLUDE (popularity_rank_top, popularity_rank_bottom) FROM ({RANK_BOTH_ENDS})
WHERE least(popularity_rank_top, popularity_rank_bottom) <= 5
"""

_VIEWS = {
    "top_5_artists_view": TOP_5_ARTISTS_VIEW,
    "bottom_5_artists_view": BOTTOM_5_ARTISTS_VIEW,
    "album_performance_comparison": ALBUM_PERFORMANCE_COMPARISON,
    "album_release_periods": ALBUM_RELEASE_PERIODS,
    "listener_engagement_heatmap": LISTENER_ENGAGEMENT_HEATMAP,
    "artist_contributions": ARTIST_CONTRIBUTIONS,
    "song_duration_analysis": SONG_DURATION_ANALYSIS,
    "new_vs_old_songs_performance": NEW_VS_OLD_SONGS_PERFORMANCE,
    "top_albums_by_total_tracks": TOP_ALBUMS_BY_TOTAL_TRACKS,
    "top_bottom_artists": TOP_BOTTOM_ARTISTS,
}

PUBLISH_VIEWS = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({view_sql})"
    for name, view_sql in _VIEWS.items()
)

LIVE_CATALOG_VIEWS = " UNION ALL ".join(
    f"""
    (WITH song AS (FROM main.song WHERE {load_filter}), album AS (FROM main.album WHERE {load_filter}),
          artist AS (FROM main.artist WHERE {load_filter})
     SELECT '{name}' AS view_name, '{phase}' AS phase, count(*) AS row_count,
            sum(COLUMNS('^(song_count|total_.*)$'))::BIGINT AS measure_total
     FROM ({view_sql}))
    """
    for name, view_sql in _VIEWS.items()
    for phase, load_filter in {
        "before": "loaded_at < DATE '2025-01-13'",
        "after": "true",
    }.items()
)

DASHBOARD_SLICER_TOTALS = f"""
SELECT coalesce(category, 'All') AS song_category, coalesce(weekday, 'All') AS day_of_week,
       coalesce(length, 'All') AS duration_minutes, count(*) AS row_count,
       count(DISTINCT song_id) AS song_count, avg(popularity) AS avg_popularity
FROM (SELECT *, {_SONG_CATEGORY} AS category, coalesce(dayname(song_added), 'Unknown') AS weekday,
             coalesce(floor(duration_ms / 60000)::BIGINT::VARCHAR, 'Unknown') AS length
      FROM song)
GROUP BY CUBE (category, weekday, length) HAVING count(*) > 0
"""

RELEASE_DRILLDOWN = f"""
SELECT ['month', 'year', 'all'][1 + grouping(release_year) + grouping(release_month)] AS level,
       release_year, release_month, count(DISTINCT album_id) AS album_count,
       count(*) AS song_count, avg(popularity) AS avg_popularity
FROM (SELECT album_id, popularity, year(release_date)::INT AS release_year,
             month(release_date)::INT AS release_month
      FROM {CURRENT_SONGS} JOIN {CURRENT_ALBUMS} USING (album_id))
GROUP BY ROLLUP (release_year, release_month)
"""

JOIN_SONG_ARTIST = """
SELECT song_id, album_id, artist_id, duration_ms, popularity, artist_name,
       count(*)::DECIMAL(38, 0) AS copies
FROM song JOIN artist USING (artist_id) GROUP BY ALL
"""

JOIN_ALBUM_SONG = """
SELECT song_id, album_id, artist_id, duration_ms, popularity, name AS album_name, release_date,
       total_tracks, count(*)::DECIMAL(38, 0) AS copies
FROM song JOIN album USING (album_id) GROUP BY ALL
"""

JOIN_STAR = f"""
SELECT pairs.* EXCLUDE (copies), artist_name, sum(copies) AS copies
FROM ({JOIN_ALBUM_SONG}) AS pairs JOIN artist USING (artist_id) GROUP BY ALL
"""
