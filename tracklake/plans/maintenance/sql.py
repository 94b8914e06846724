"""DuckDB reference queries for the maintenance jobs, assuming an empty output directory."""

from tracklake.operators.sql import (
    CURRENT_ALBUMS,
    CURRENT_ARTISTS,
    CURRENT_SONGS,
    NEWEST_FIRST,
    STAGED_RECORDS,
)
from tracklake.schemas import ALBUM, ENTITIES, SONG

_CUTOFF = "TIMESTAMP '2025-01-13'"

UPSERT_CURRENT_SONGS = f"""
SELECT {", ".join(SONG.columns)}, snapshot_at,
       CASE WHEN first_loaded_at >= {_CUTOFF} THEN 'inserted'
            WHEN loaded_at >= {_CUTOFF} THEN 'updated' ELSE 'kept' END AS action
FROM {CURRENT_SONGS}
JOIN (SELECT song_id, min(loaded_at) AS first_loaded_at FROM song GROUP BY ALL) USING (song_id)
"""

MERGE_STAGED_ALBUMS = f"""
WITH stored AS (
    SELECT album_id, struct_pack(name, release_date, total_tracks, url) AS old, snapshot_at
    FROM {CURRENT_ALBUMS}
), staged AS (
    SELECT album_id, struct_pack(name, release_date, total_tracks, url) AS new, modified_at
    FROM {STAGED_RECORDS[ALBUM]} WHERE NOT is_bad AND album_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY album_id ORDER BY modified_at DESC, file_key DESC, record_no DESC) = 1
)
SELECT album_id, unnest(CASE WHEN action = 'kept' THEN old ELSE new END), action
FROM (SELECT *, CASE WHEN snapshot_at IS NULL THEN 'inserted'
                     WHEN modified_at > snapshot_at AND new IS DISTINCT FROM old THEN 'updated'
                     ELSE 'kept' END AS action
      FROM stored FULL JOIN staged USING (album_id))
"""

INCREMENTAL_ALBUM_PERFORMANCE = f"""
SELECT album_id, name AS album_name, sum(DISTINCT popularity)::BIGINT AS total_popularity,
       (sum(DISTINCT popularity) FILTER (was_stored))::BIGINT AS previous_total,
       NOT bool_or(was_stored) AS is_new
FROM (SELECT album_id, name, popularity,
             greatest(album.loaded_at, song.loaded_at) < {_CUTOFF} AS was_stored
      FROM album JOIN song USING (album_id))
GROUP BY ALL
"""

CURRENT_CATALOG = f"""
SELECT song_id, song_name, duration_ms, popularity, song_added, album_id, name AS album_name,
       release_date, total_tracks, artist_id, artist_name
FROM {CURRENT_SONGS}
LEFT JOIN {CURRENT_ALBUMS} USING (album_id) LEFT JOIN {CURRENT_ARTISTS} USING (artist_id)
"""

ALBUM_HISTORY = f"""
WITH observed AS (
    SELECT *, struct_pack(name, release_date, total_tracks) AS details
    FROM album WHERE album_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY album_id, snapshot_at ORDER BY {NEWEST_FIRST}) = 1
), compared AS (
    SELECT *, details IS DISTINCT FROM
              lag(details) OVER (PARTITION BY album_id ORDER BY snapshot_at) AS changed
    FROM observed
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY album_id ORDER BY snapshot_at))::INT AS version
    FROM compared
)
SELECT album_id, version, name, release_date, total_tracks, min(snapshot_at) AS valid_from,
       lead(min(snapshot_at)) OVER (PARTITION BY album_id ORDER BY version) AS valid_to,
       count(*) AS observations
FROM numbered GROUP BY album_id, version, name, release_date, total_tracks
"""

COMPACT_WAREHOUSE = " UNION ALL ".join(f"""
    SELECT '{entity.table}' AS table_name, snapshot_at::DATE AS snapshot_date,
           count(*) AS rows_before, count(*) FILTER (is_header) AS header_rows,
           count(*) FILTER (NOT is_header AND load_no > 1) AS duplicate_rows,
           count(*) FILTER (NOT is_header AND load_no = 1) AS rows_after
    FROM (SELECT snapshot_at,
                 {entity.id_column} IS NOT DISTINCT FROM '{entity.id_column}' AS is_header,
                 row_number() OVER (
                     PARTITION BY {", ".join(entity.columns)}, snapshot_id, snapshot_at) AS load_no
          FROM {entity.table})
    GROUP BY ALL
    """ for entity in ENTITIES)
