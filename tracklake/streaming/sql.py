"""DuckDB reference queries for each streaming job's output after all input is processed."""

from tracklake.operators.sql import (
    ACCEPTED_RECORDS,
    CURRENT_SONGS,
    SNAPSHOT_ALBUMS,
    SNAPSHOT_ARTISTS,
    SNAPSHOT_DOCUMENTS,
    SNAPSHOT_SONGS,
)
from tracklake.plans.ingest.sql import SNAPSHOT_RECORDS
from tracklake.schemas import ALBUM, ARTIST, ENTITIES, SONG

STREAM_TRANSFORM_SNAPSHOTS = f"""
SELECT snapshot_id, count(*) AS song_rows, coalesce(any_value(albums), 0) AS album_rows,
       coalesce(any_value(artists), 0) AS artist_rows, sum(popularity)::BIGINT AS total_popularity
FROM {SNAPSHOT_SONGS}
LEFT JOIN (SELECT snapshot_id, count(*) AS albums FROM {SNAPSHOT_ALBUMS} GROUP BY ALL)
    USING (snapshot_id)
LEFT JOIN (SELECT snapshot_id, count(*) AS artists FROM {SNAPSHOT_ARTISTS} GROUP BY ALL)
    USING (snapshot_id)
GROUP BY snapshot_id
"""

ARCHIVE_PROCESSED_SNAPSHOTS = f"""
SELECT snapshot_id, CASE WHEN document IS NULL THEN 'failed' ELSE 'archived' END AS status,
       CASE WHEN document IS NULL THEN file_key
            ELSE 'raw_data/processed/' || string_split(file_key, '/')[-1] END AS final_key,
       strlen(body) AS size_bytes, md5(body) AS body_md5
FROM {SNAPSHOT_DOCUMENTS}
"""

STREAM_AUTO_INGEST = " UNION ALL ".join(
    f"""SELECT table_name, file_key, {entity.id_column} AS entity_id,
               {entity.name_column} AS entity_name
        FROM {records}""" for entity, records in ACCEPTED_RECORDS.items()
)

STREAM_SNAPSHOTS_TO_DASHBOARD = f"""
SELECT artist_id, count(*) AS song_rows, count(DISTINCT song_id) AS song_count,
       avg(popularity) AS avg_popularity
FROM {SNAPSHOT_SONGS} SEMI JOIN {SNAPSHOT_ARTISTS} USING (artist_id) GROUP BY ALL
"""

STREAM_LOAD_MONITOR = " UNION ALL ".join(f"""
    SELECT '{entity.table}' AS table_name,
           time_bucket(INTERVAL 8 HOURS, snapshot_at) AS window_start,
           count(*) AS row_count, count(*) FILTER (delay > 3600) AS late_rows,
           max(delay) AS max_delay_seconds
    FROM (SELECT *, floor((epoch_us(loaded_at) - epoch_us(snapshot_at)) / 1e6)::BIGINT AS delay
          FROM {entity.table})
    GROUP BY ALL
    """ for entity in ENTITIES)

STREAM_CURRENT_SONGS = f"""
SELECT song_id, song_name, popularity, peak_popularity, first_seen_at, last_seen_at
FROM {CURRENT_SONGS}
JOIN (SELECT song_id, max(popularity) AS peak_popularity, min(snapshot_at) AS first_seen_at,
             max(snapshot_at) AS last_seen_at
      FROM song GROUP BY ALL) USING (song_id)
"""

STREAM_ARTIST_POPULARITY_WINDOWS = """
SELECT artist_id, time_bucket(INTERVAL 8 HOURS, snapshot_at) - to_hours(back) AS window_start,
       count(*) AS observations, avg(popularity) AS avg_popularity,
       max(popularity) AS max_popularity
FROM (SELECT DISTINCT snapshot_id, snapshot_at, song_id, artist_id, popularity,
             unnest([0, 8, 16]) AS back
      FROM song WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND popularity IS NOT NULL)
GROUP BY ALL
"""

STREAM_SONGS_WITH_ALBUMS = """
SELECT DISTINCT snapshot_id, song_id, popularity, album_id, name AS album_name, release_date,
       total_tracks
FROM song JOIN album USING (snapshot_id, album_id)
"""

_LOADED_ROWS_SQL = {entity: f"""(
        SELECT snapshot_id, {", ".join(entity.columns)} FROM {records}
        UNION ALL
        SELECT (SELECT any_value(snapshot_id) FROM staged_files WHERE file_key = accepted.file_key),
               {", ".join(entity.columns)}
        FROM {ACCEPTED_RECORDS[entity]} AS accepted
    )""" for entity, records in SNAPSHOT_RECORDS.items()}

STREAM_STAGING_HANDOFF = f"""
SELECT table_name, snapshot_id, nullif(COLUMNS('^(entity_id|entity_name|url)$'), 'NULL'),
       duration_ms, popularity, song_added, nullif(COLUMNS('^(album|artist)_id$'), 'NULL'),
       release_date, total_tracks
FROM (SELECT 'song' AS table_name, snapshot_id, song_id AS entity_id, song_name AS entity_name, url,
             duration_ms, popularity, song_added::DATE AS song_added, album_id, artist_id
      FROM {_LOADED_ROWS_SQL[SONG]}
      UNION ALL BY NAME
      SELECT 'album' AS table_name, snapshot_id, album_id AS entity_id, name AS entity_name, url,
             release_date, total_tracks
      FROM {_LOADED_ROWS_SQL[ALBUM]}
      UNION ALL BY NAME
      SELECT 'artist' AS table_name, snapshot_id, artist_id AS entity_id,
             artist_name AS entity_name, external_url AS url
      FROM {_LOADED_ROWS_SQL[ARTIST]})
"""
