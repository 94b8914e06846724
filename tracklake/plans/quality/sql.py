"""DuckDB reference queries for the data quality checks."""

from tracklake.operators.sql import (
    ROUTED_FILES,
    SNAPSHOT_DOCUMENTS,
    SNAPSHOT_ITEMS,
    SNAPSHOT_PLAYLISTS,
    STAGED_RECORDS,
)
from tracklake.schemas import ENTITIES

_ALL_RECORDS = " UNION ALL ".join(
    f"SELECT file_key, table_name, record_no, is_bad, is_header, bad_column FROM {records}"
    for records in STAGED_RECORDS.values()
)

_ALL_ROWS = " UNION ALL ".join(
    f"""SELECT '{entity.table}' AS table_name, {entity.id_column} AS id,
               snapshot_id, snapshot_at, loaded_at
        FROM {entity.table}""" for entity in ENTITIES
)

MISSED_REFRESHES = """
SELECT playlist_id, gap_start, gap_end,
       floor(epoch(gap_end - gap_start) / 28800 + 0.5)::BIGINT - 1 AS missed_runs,
       (SELECT count(DISTINCT fetch_id) FROM playlist_fetches AS failed
        WHERE failed.playlist_id = gaps.playlist_id AND failed.payload.items IS NULL
          AND failed.fetched_at > gap_start AND failed.fetched_at < gap_end) AS failed_calls
FROM (SELECT playlist_id, fetched_at AS gap_end,
             lag(fetched_at) OVER (PARTITION BY playlist_id ORDER BY fetched_at) AS gap_start
      FROM playlist_fetches WHERE payload.items IS NOT NULL) AS gaps
WHERE gap_end > gap_start + INTERVAL 12 HOURS
"""

VALIDATE_SNAPSHOTS = f"""
WITH members AS (
    SELECT snapshot_id, count(*) AS playlist_count,
           count(*) FILTER (json_type(payload, '$.items') IS DISTINCT FROM 'ARRAY')
               AS failed_playlists
    FROM {SNAPSHOT_PLAYLISTS} GROUP BY ALL
), items AS (
    SELECT snapshot_id, count(*) AS item_count, count(*) FILTER (NOT has_track) AS null_tracks,
           count(*) FILTER (has_track AND (item ->> '$.track.id') IS NULL) AS null_song_ids,
           count(*) FILTER (
               has_track AND coalesce(json_array_length(item, '$.track.album.artists'), 0) = 0
           ) AS no_album_artist
    FROM (SELECT *, json_type(item, '$.track') IS NOT DISTINCT FROM 'OBJECT' AS has_track
          FROM {SNAPSHOT_ITEMS})
    GROUP BY ALL
), counted AS (
    SELECT snapshot_id,
           CASE WHEN readable THEN coalesce(COLUMNS(* EXCLUDE (snapshot_id, readable)), 0)::INT END
               AS '\\0'
    FROM (SELECT snapshot_id, document IS NOT NULL AS readable FROM {SNAPSHOT_DOCUMENTS})
    LEFT JOIN members USING (snapshot_id) LEFT JOIN items USING (snapshot_id)
)
SELECT snapshot_id,
       CASE WHEN item_count IS NULL THEN 'invalid' WHEN item_count = 0 THEN 'empty'
            WHEN failed_playlists + null_tracks + null_song_ids + no_album_artist > 0 THEN 'flawed'
            ELSE 'ok' END AS status,
       * EXCLUDE (snapshot_id)
FROM counted
"""

LIST_STAGED_FILES = f"""
SELECT file_key, string_split(file_key, '/')[-1] AS file_name, table_name,
       strlen(body) AS size_bytes, md5(body) AS body_md5, modified_at
FROM {ROUTED_FILES}
"""

DUPLICATE_STAGED_FILES = f"""
SELECT file_key, table_name,
       first_value(file_key) OVER (copies ORDER BY modified_at, file_key) AS original_key,
       count(*) OVER copies AS group_size
FROM {ROUTED_FILES} WHERE table_name IS NOT NULL
WINDOW copies AS (PARTITION BY table_name, body)
QUALIFY file_key <> original_key
"""

REJECTED_ROWS = f"""
SELECT file_key, record_no, table_name,
       CASE WHEN is_header THEN 'repeated_header' WHEN bad_column IS NULL THEN 'field_count'
            ELSE 'bad_value' END AS reason,
       CASE WHEN NOT is_header THEN bad_column END AS column_name
FROM ({_ALL_RECORDS}) WHERE is_bad OR is_header
"""

LOAD_HISTORY = f"""
SELECT file_key, table_name,
       CASE WHEN parsed = 0 THEN 'empty' WHEN errors > 0 THEN 'failed' ELSE 'loaded' END AS status,
       parsed AS rows_parsed, CASE WHEN errors > 0 THEN 0 ELSE parsed END AS rows_loaded,
       errors AS error_count, first_error_record
FROM (SELECT file_key, table_name, count(record_no) AS parsed, count(*) FILTER (is_bad) AS errors,
             min(record_no) FILTER (is_bad) AS first_error_record
      FROM {ROUTED_FILES} LEFT JOIN ({_ALL_RECORDS}) USING (file_key, table_name)
      WHERE table_name IS NOT NULL GROUP BY ALL)
"""

TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{entity.table}' AS table_name, count(*) AS row_count FROM {entity.table}"
    for entity in ENTITIES
)

DAILY_RECORD_COUNTS = f"""
SELECT table_name, load_date, count(*) AS row_count, count(DISTINCT snapshot_id) AS snapshot_count,
       count(DISTINCT id) FILTER (loaded_at = first_loaded_at) AS new_ids,
       (sum(count(*)) OVER (PARTITION BY table_name ORDER BY load_date))::BIGINT AS total_rows
FROM (SELECT *, loaded_at::DATE AS load_date,
             min(loaded_at) OVER (PARTITION BY table_name, id) AS first_loaded_at
      FROM ({_ALL_ROWS}))
GROUP BY table_name, load_date
"""

LOAD_ALERTS = f"""
WITH loads AS (SELECT table_name, loaded_at::DATE AS load_date, loaded_at FROM ({_ALL_ROWS})),
calendar AS (
    SELECT table_name,
           unnest(generate_series(min(load_date), (SELECT max(load_date) FROM loads),
                                  INTERVAL 1 DAY))::DATE AS load_date
    FROM loads GROUP BY table_name
)
SELECT *, CASE WHEN row_count = 0 THEN 'silent' WHEN 2 * row_count < usual_rows THEN 'low'
               WHEN row_count > 2 * usual_rows THEN 'high' ELSE 'ok' END AS status
FROM (SELECT table_name, load_date, count(loaded_at) AS row_count,
             avg(count(loaded_at)) OVER (PARTITION BY table_name ORDER BY load_date
                 ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows
      FROM calendar LEFT JOIN loads USING (table_name, load_date) GROUP BY table_name, load_date)
"""

_KEY_CHECKS = " UNION ALL ".join(f"""
    SELECT '{entity.table}' AS table_name,
           unnest(['null_key', 'repeated_key', 'repeated_in_snapshot', 'header_row']) AS check_name,
           unnest([count(*) - count(id),
                   count(id) - count(DISTINCT id),
                   count(id) - count(DISTINCT (id, snapshot_id)) FILTER (id IS NOT NULL),
                   count(*) FILTER (id = '{entity.id_column}')]) AS violations
    FROM (SELECT {entity.id_column} AS id, snapshot_id FROM {entity.table})
    """ for entity in ENTITIES)

CONSISTENCY_REPORT = f"""
{_KEY_CHECKS}
UNION ALL SELECT 'song', 'orphan_album', count(album_id) FROM song ANTI JOIN album USING (album_id)
UNION ALL SELECT 'song', 'orphan_artist', count(artist_id)
FROM song ANTI JOIN artist USING (artist_id)
"""

INCOMPLETE_SNAPSHOTS = f"""
WITH missing AS (
    SELECT snapshot_id, count(DISTINCT album_id) AS albums
    FROM song ANTI JOIN album USING (snapshot_id, album_id) GROUP BY ALL
)
SELECT snapshot_id, min(snapshot_at) AS snapshot_at,
       count(*) FILTER (table_name = 'song') AS song_rows,
       count(*) FILTER (table_name = 'album') AS album_rows,
       count(*) FILTER (table_name = 'artist') AS artist_rows,
       coalesce(any_value(albums), 0) AS missing_albums
FROM ({_ALL_ROWS}) LEFT JOIN missing USING (snapshot_id)
GROUP BY snapshot_id HAVING least(song_rows, album_rows, artist_rows) = 0 OR missing_albums > 0
"""

JOIN_FANOUT_REPORT = """
SELECT artist_id, song_rows, coalesce(copies, 0) AS artist_rows,
       (song_rows::HUGEINT * artist_rows)::DECIMAL(38, 0) AS song_artist_rows,
       coalesce(pairs, 0)::DECIMAL(38, 0) AS song_album_rows,
       (song_album_rows::HUGEINT * artist_rows)::DECIMAL(38, 0) AS star_rows
FROM (SELECT artist_id, count(*) AS song_rows FROM song WHERE artist_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT artist_id, count(*) AS copies FROM artist GROUP BY ALL) USING (artist_id)
LEFT JOIN (SELECT artist_id, count(*) AS pairs FROM song JOIN album USING (album_id) GROUP BY ALL)
    USING (artist_id)
"""

ORPHAN_SONGS = """
SELECT song_id, album_id, artist_id, album_missing, artist_missing,
       count(*) AS song_rows, max(popularity) AS max_popularity
FROM (SELECT *, NOT EXISTS (FROM album WHERE album.album_id = song.album_id) AS album_missing,
             NOT EXISTS (FROM artist WHERE artist.artist_id = song.artist_id) AS artist_missing
      FROM song WHERE song_id IS NOT NULL)
WHERE album_missing OR artist_missing GROUP BY ALL
"""

NAMESAKE_ARTISTS = """
SELECT artist_id, artist_name, count(*) AS artist_rows,
       count(*) OVER (PARTITION BY artist_name) AS ids_of_name,
       count(*) OVER (PARTITION BY artist_id) AS names_of_id
FROM artist WHERE artist_id IS NOT NULL GROUP BY artist_id, artist_name
QUALIFY ids_of_name > 1 OR names_of_id > 1
"""
