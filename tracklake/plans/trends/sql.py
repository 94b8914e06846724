"""DuckDB SQL equivalents of the chart and trend queries."""

from tracklake.operators.sql import (
    CURRENT_ALBUMS,
    CURRENT_ARTISTS,
    CURRENT_SONGS,
    NEWEST_FIRST,
)

_DAILY_SONGS_WITH_POPULARITY = f"""(
    SELECT *, snapshot_at::DATE AS snapshot_date
    FROM song WHERE song_id IS NOT NULL AND popularity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id, snapshot_date ORDER BY {NEWEST_FIRST}) = 1
)"""

CURRENT_TOP_SONGS = f"""
SELECT (row_number() OVER (ORDER BY popularity DESC, song_id))::INT AS chart_rank,
       song_id, song_name, popularity, artist_id, artist_name
FROM {CURRENT_SONGS} LEFT JOIN {CURRENT_ARTISTS} USING (artist_id)
WHERE popularity IS NOT NULL QUALIFY chart_rank <= 50
"""

DAILY_TOP_ARTISTS = f"""
WITH charts AS (
    SELECT * FROM {_DAILY_SONGS_WITH_POPULARITY}
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY popularity DESC, song_id) <= 50
)
SELECT snapshot_date,
       (row_number() OVER (PARTITION BY snapshot_date
           ORDER BY count(*) DESC, sum(popularity) DESC, artist_id))::INT AS artist_rank,
       artist_id, count(*) AS song_count, sum(popularity)::BIGINT AS total_popularity
FROM charts WHERE artist_id IS NOT NULL GROUP BY snapshot_date, artist_id QUALIFY artist_rank <= 5
"""

TOP_SONGS_PER_ARTIST = """
WITH peaks AS (
    SELECT * FROM song
    WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND popularity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist_id, song_id ORDER BY popularity DESC, snapshot_at) = 1
)
SELECT artist_id,
       (row_number() OVER (PARTITION BY artist_id ORDER BY popularity DESC, song_id))::INT
           AS song_rank,
       song_id, popularity AS peak_popularity, snapshot_at AS peak_at
FROM peaks QUALIFY song_rank <= 3
"""

ARTIST_PERFORMANCE_COMPARISON = f"""
SELECT artist_id, count(*) AS song_count, count(DISTINCT album_id) AS album_count,
       avg(popularity) AS avg_popularity, avg(duration_ms) / 60000 AS avg_duration_min,
       sum(snapshots)::BIGINT AS appearances,
       CASE WHEN avg(popularity) IS NOT NULL
            THEN rank() OVER (ORDER BY avg(popularity) DESC NULLS LAST) END AS popularity_rank
FROM {CURRENT_SONGS}
JOIN (SELECT song_id, count(DISTINCT snapshot_id) AS snapshots FROM song GROUP BY ALL)
    USING (song_id)
WHERE artist_id IS NOT NULL GROUP BY artist_id
"""

SONG_POPULARITY_TREND = f"""
SELECT song_id, snapshot_date, popularity,
       popularity::BIGINT - lag(popularity) OVER by_day AS popularity_change,
       avg(popularity) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS avg_7d
FROM {_DAILY_SONGS_WITH_POPULARITY} WINDOW by_day AS (PARTITION BY song_id ORDER BY snapshot_date)
"""

WEEKLY_POPULARITY_MOVERS = f"""
WITH weeks AS (
    SELECT song_id, date_trunc('week', snapshot_at)::DATE AS week_start, popularity
    FROM song WHERE song_id IS NOT NULL AND popularity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id, week_start ORDER BY {NEWEST_FIRST}) = 1
), moves AS (
    SELECT later.*, earlier.popularity AS previous_popularity,
           later.popularity::BIGINT - earlier.popularity AS popularity_change
    FROM weeks AS later JOIN weeks AS earlier
        ON later.song_id = earlier.song_id AND later.week_start = earlier.week_start + 7
)
SELECT week_start, CASE WHEN popularity_change > 0 THEN 'up' ELSE 'down' END AS direction,
       (row_number() OVER (PARTITION BY week_start, direction
           ORDER BY abs(popularity_change) DESC, song_id))::INT AS mover_rank,
       song_id, popularity, previous_popularity, popularity_change
FROM moves WHERE popularity_change <> 0 QUALIFY mover_rank <= 10
"""

RECENT_RELEASES_VS_OLDER = f"""
WITH days AS (
    SELECT snapshot_at::DATE AS snapshot_date, album_id, popularity
    FROM song WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id, snapshot_date ORDER BY {NEWEST_FIRST}) = 1
)
SELECT snapshot_date,
       CASE WHEN release_date IS NULL THEN 'Unknown'
            WHEN release_date >= snapshot_date - 20 THEN 'Recent' ELSE 'Older'
       END AS release_category,
       count(*) AS song_count, avg(popularity) AS avg_popularity
FROM days LEFT JOIN {CURRENT_ALBUMS} USING (album_id) GROUP BY ALL
"""

RELEASE_TO_PLAYLIST_LAG = """
SELECT added_month, count(*) AS song_count, count(*) FILTER (days < 0) AS added_before_release,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_lag_days
FROM (SELECT date_trunc('month', min(song_added))::DATE AS added_month,
             (min(song_added) - min(release_date))::INT AS days
      FROM song LEFT JOIN album USING (album_id) WHERE song_id IS NOT NULL GROUP BY song_id)
WHERE days IS NOT NULL GROUP BY added_month
"""
