"""DuckDB reference queries for the playlist analyses."""

from tracklake.operators.sql import parse_timestamp_sql

_ITEM_COLUMNS = """
    (generate_subscripts(payload.items, 1) - 1)::INT AS item_pos, unnest(payload.items) AS item
"""

_LATEST_FETCHES = """(
    SELECT * FROM playlist_fetches WHERE payload.items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

_PLAYLIST_STATE_CTES = f"""
states AS (
    SELECT *,
           row_number() OVER (PARTITION BY playlist_id ORDER BY fetched_at, fetch_id) AS state_no,
           count(*) OVER (PARTITION BY playlist_id) AS last_state_no
    FROM (SELECT * FROM playlist_fetches WHERE payload.items IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY playlist_id, snapshot_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)
), sightings AS (
    SELECT * EXCLUDE (item), item.track.id AS song_id, item.track.popularity AS popularity
    FROM (SELECT * EXCLUDE (payload), {_ITEM_COLUMNS} FROM states) WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY playlist_id, state_no, song_id ORDER BY item_pos) = 1
)"""

FLATTEN_PLAYLIST_ITEMS = f"""
SELECT DISTINCT fetch_id, item_pos, snapshot_id, playlist_id, item.track.id AS song_id,
       item.track.popularity AS popularity, item.track.album.id AS album_id,
       item.track.album.artists[1].id AS artist_id, {parse_timestamp_sql("item.added_at")} AS added_at
FROM (SELECT * EXCLUDE (payload), {_ITEM_COLUMNS} FROM playlist_fetches) WHERE item.track IS NOT NULL
"""

PLAYLIST_PROFILE = f"""
WITH tracks AS (SELECT playlist_id, unnest(payload.items).track AS track FROM {_LATEST_FETCHES}),
credits AS (SELECT playlist_id, unnest(track.artists).id AS artist_id FROM tracks)
SELECT playlist_id, feed_id, playlist_name, fetched_at, count(track) AS track_count,
       coalesce(any_value(artists), 0) AS artist_count,
       sum(track.duration_ms) / 60000 AS total_minutes, avg(track.popularity) AS avg_popularity
FROM playlists LEFT JOIN {_LATEST_FETCHES} USING (playlist_id) LEFT JOIN tracks USING (playlist_id)
LEFT JOIN (SELECT playlist_id, count(DISTINCT artist_id) AS artists FROM credits GROUP BY ALL)
    USING (playlist_id)
GROUP BY ALL
"""

PLAYLIST_OVERLAP = f"""
WITH songs AS (
    SELECT playlist_id, song_id, count(*) OVER (PARTITION BY playlist_id) AS size
    FROM (SELECT DISTINCT playlist_id, unnest(payload.items).track.id AS song_id
          FROM {_LATEST_FETCHES})
    WHERE song_id IS NOT NULL
)
SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared_songs,
       any_value(a.size + b.size) - count(*) AS union_songs, shared_songs / union_songs AS jaccard
FROM songs AS a JOIN songs AS b ON a.song_id = b.song_id AND a.playlist_id < b.playlist_id
GROUP BY playlist_a, playlist_b HAVING 10 * shared_songs >= union_songs
"""

PLAYLIST_CHANGES = f"""
WITH {_PLAYLIST_STATE_CTES}
SELECT playlist_id, snapshot_id, song_id,
       CASE WHEN old_pos IS NULL THEN 'entered' WHEN new_pos IS NULL THEN 'left' ELSE 'moved'
       END AS change,
       old_pos, new_pos
FROM (SELECT playlist_id, state_no + 1 AS state_no, song_id, item_pos AS old_pos FROM sightings)
FULL JOIN (SELECT playlist_id, state_no, song_id, item_pos AS new_pos FROM sightings)
    USING (playlist_id, state_no, song_id)
JOIN states USING (playlist_id, state_no)
WHERE state_no > 1 AND old_pos IS DISTINCT FROM new_pos
"""

PLAYLIST_STAYS = f"""
WITH {_PLAYLIST_STATE_CTES}
SELECT playlist_id, song_id,
       (row_number() OVER (PARTITION BY playlist_id, song_id ORDER BY absences))::INT AS stay_no,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
       first(popularity ORDER BY state_no) AS first_popularity,
       last(popularity ORDER BY state_no) AS last_popularity,
       count(*) AS state_count, min(item_pos) AS best_pos,
       bool_or(state_no = last_state_no) AS ongoing
FROM (SELECT *, state_no - row_number() OVER (PARTITION BY playlist_id, song_id ORDER BY state_no)
                    AS absences
      FROM sightings)
GROUP BY playlist_id, song_id, absences
"""
