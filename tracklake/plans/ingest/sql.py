"""DuckDB reference queries for the results of the ingestion jobs."""

from tracklake.operators.sql import (
    ACCEPTED_RECORDS,
    SNAPSHOT_ALBUMS,
    SNAPSHOT_ARTISTS,
    SNAPSHOT_ITEMS,
    SNAPSHOT_PLAYLISTS,
    SNAPSHOT_SONGS,
    SPLIT_RECORDS,
    STAGED_RECORDS,
    parse_timestamp_sql,
)
from tracklake.schemas import ALBUM, ARTIST, SONG

SNAPSHOT_RECORDS = {
    SONG: SNAPSHOT_SONGS,
    ALBUM: SNAPSHOT_ALBUMS,
    ARTIST: SNAPSHOT_ARTISTS,
}

_SNAPSHOT_PAYLOADS = """(
    WITH answers AS (
        SELECT * FROM playlist_fetches JOIN playlists USING (playlist_id)
        WHERE payload IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY snapshot_id, playlist_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
    ), placed AS (
        SELECT *,
               row_number() OVER (PARTITION BY snapshot_id ORDER BY list_pos, playlist_id) AS place
        FROM answers
    )
    SELECT *, min(place) OVER namesakes AS first_place FROM placed
    WINDOW namesakes AS (PARTITION BY snapshot_id, playlist_name)
    QUALIFY place = max(place) OVER namesakes
)"""

LAND_SNAPSHOTS = f"""
SELECT snapshot_id,
       (row_number() OVER (PARTITION BY snapshot_id ORDER BY first_place) - 1)::INT AS playlist_pos,
       'raw_data/to_process/raw_' || strftime(started_at, '%Y%m%dT%H%M%S') || '_' || snapshot_id
           || '.json' AS file_key,
       playlist_name, string_split(playlist_link, '/')[-1] AS playlist_uri,
       coalesce(len(payload.items), 0)::INT AS item_count,
       coalesce(list_aggregate([item.track.id FOR item IN payload.items], 'string_agg', ','), '')
           AS song_ids
FROM {_SNAPSHOT_PAYLOADS}
JOIN (SELECT snapshot_id, min(fetched_at) AS started_at FROM playlist_fetches GROUP BY ALL)
    USING (snapshot_id)
"""

WRITE_SNAPSHOTS = f"""
SELECT snapshot_id,
       (row_number() OVER (PARTITION BY snapshot_id ORDER BY first_place) - 1)::INT AS playlist_pos,
       playlist_name, len(payload.items)::INT AS item_count
FROM {_SNAPSHOT_PAYLOADS}
"""

READ_SNAPSHOTS = f"""
SELECT snapshot_id, playlist_pos, playlist_name,
       CASE WHEN json_type(payload, '$.items') = 'ARRAY'
            THEN json_array_length(payload, '$.items')::INT END AS item_count
FROM {SNAPSHOT_PLAYLISTS}
"""

EXPLODE_ITEMS = f"""
SELECT snapshot_id, playlist_pos, item_pos, playlist_name, item ->> '$.track.id' AS song_id,
       (item ->> '$.track.popularity')::INT AS popularity,
       {parse_timestamp_sql("(item ->> '$.added_at')")} AS added_at
FROM {SNAPSHOT_ITEMS} WHERE json_type(item, '$.track') = 'OBJECT'
"""

NORMALIZE_SONGS = f"SELECT * EXCLUDE (snapshot_at) FROM {SNAPSHOT_SONGS}"

NORMALIZE_ALBUMS = f"SELECT * EXCLUDE (snapshot_at) FROM {SNAPSHOT_ALBUMS}"

NORMALIZE_ARTISTS = f"SELECT * EXCLUDE (snapshot_at) FROM {SNAPSHOT_ARTISTS}"

TRANSFORM_SNAPSHOTS = " UNION ALL ".join(f"""
    SELECT snapshot_id, '{entity.label}' AS entity,
           nullif({entity.id_column}, 'NULL') AS entity_id,
           nullif({entity.name_column}, 'NULL') AS entity_name,
           'transformed_data/{entity.label}_data/{entity.label}_transformed_'
               || strftime(snapshot_at, '%Y%m%dT%H%M%S') || '_' || snapshot_id AS batch_name
    FROM {records}
    """ for entity, records in SNAPSHOT_RECORDS.items())

READ_STAGED_CSV = f"""
SELECT file_key, table_name, record_no, generate_subscripts(fields, 1)::INT AS field_no,
       unnest(fields) AS value
FROM {SPLIT_RECORDS} WHERE table_name IS NOT NULL
"""

CREATE_TABLES = " UNION ALL ".join(f"""
    SELECT '{entity.table}' AS table_name,
           (SELECT string_agg(column_name, ', ') FROM (DESCRIBE {entity.table})) AS column_names,
           count(*) AS row_count
    FROM {entity.table}
    """ for entity in SNAPSHOT_RECORDS)

LOAD_SONG_TABLE = (
    f"SELECT file_key, {', '.join(SONG.columns)} FROM {ACCEPTED_RECORDS[SONG]}"
)

LOAD_ALBUM_TABLE = (
    f"SELECT file_key, {', '.join(ALBUM.columns)} FROM {ACCEPTED_RECORDS[ALBUM]}"
)

LOAD_ARTIST_TABLE = (
    f"SELECT file_key, {', '.join(ARTIST.columns)} FROM {ACCEPTED_RECORDS[ARTIST]}"
)

LOAD_SONGS_CONTINUE = f"""
SELECT file_key, {", ".join(SONG.columns)} FROM {STAGED_RECORDS[SONG]} WHERE NOT is_bad
"""

REFRESH_WAREHOUSE = " UNION ALL ".join(f"""
    SELECT '{entity.table}' AS table_name,
           count(*) FILTER (origin = 'table') AS rows_before,
           count(*) FILTER (origin = 'snapshot') AS rows_from_snapshots,
           count(*) FILTER (origin = 'file') AS rows_from_files,
           count(*) AS rows_after, count(DISTINCT id) AS distinct_ids
    FROM (SELECT 'table' AS origin, {entity.id_column} AS id FROM {entity.table}
          UNION ALL SELECT 'snapshot', {entity.id_column} FROM {records}
          UNION ALL SELECT 'file', {entity.id_column} FROM {ACCEPTED_RECORDS[entity]})
    """ for entity, records in SNAPSHOT_RECORDS.items())

INGEST_FETCHES = f"""
WITH tracks AS (
    SELECT snapshot_id, unnest(payload.items).track AS track FROM {_SNAPSHOT_PAYLOADS}
), credits AS (
    SELECT snapshot_id, unnest(track.artists) AS credit FROM tracks
), records AS (
    SELECT 'song' AS table_name, snapshot_id, track.id AS id FROM tracks WHERE track IS NOT NULL
    UNION SELECT 'album', snapshot_id, track.album.id FROM tracks WHERE track.album IS NOT NULL
    UNION SELECT 'artist', snapshot_id, credit.id FROM credits WHERE credit IS NOT NULL
)
SELECT table_name, count(snapshot_id) AS row_count, count(DISTINCT id) AS distinct_ids
FROM (VALUES ('song'), ('album'), ('artist')) AS names(table_name)
LEFT JOIN records USING (table_name) GROUP BY ALL
"""
