"""Reference implementations of the audit queries in DuckDB SQL."""

from tracklake.operators.sql import (
    ROUTED_FILES,
    SNAPSHOT_DOCUMENTS,
    SNAPSHOT_PLAYLISTS,
    SNAPSHOT_SONGS,
    STAGED_RECORDS,
)
from tracklake.plans.ingest.sql import SNAPSHOT_RECORDS
from tracklake.schemas import DATE, ENTITIES, SONG, TEXT, Entity
from tracklake.sources.tables import TRACED_TABLES

_WITH_TRACED = "WITH " + ", ".join(
    f"{name} AS (FROM {traced_name})" for name, traced_name in TRACED_TABLES.items()
)

_LOADS = " UNION ALL ".join(
    f"SELECT snapshot_id, min(loaded_at) AS moment FROM {entity.table} GROUP BY ALL"
    for entity in ENTITIES
)
_BAD_FILES = " UNION ".join(
    f"SELECT file_key FROM {records} WHERE is_bad"
    for records in STAGED_RECORDS.values()
)

SNAPSHOT_FUNNEL = f"""
{_WITH_TRACED}, files AS (
    FROM {ROUTED_FILES} WHERE table_name IS NOT NULL AND snapshot_id IS NOT NULL
), times AS (
    FROM (SELECT snapshot_id, min(fetched_at) FILTER (payload IS NOT NULL) AS fetched_at
          FROM playlist_fetches GROUP BY ALL)
    FULL JOIN (SELECT snapshot_id, landed_at FROM raw_snapshots) USING (snapshot_id)
    FULL JOIN (SELECT snapshot_id, if(count(*) = 3, max(moment), NULL) AS staged_at
               FROM (SELECT snapshot_id, table_name, min(modified_at) AS moment
                     FROM files GROUP BY ALL)
               GROUP BY snapshot_id) USING (snapshot_id)
    FULL JOIN (SELECT snapshot_id, if(count(*) = 3, max(moment), NULL) AS loaded_at
               FROM ({_LOADS}) GROUP BY snapshot_id) USING (snapshot_id)
), sightings AS (
    SELECT snapshot_id, 'fetch' AS stage, unnest(payload.items).track.id AS id FROM playlist_fetches
    UNION SELECT snapshot_id, 'landing', song_id FROM {SNAPSHOT_SONGS}
    UNION SELECT files.snapshot_id, 'staging', song_id
          FROM {STAGED_RECORDS[SONG]} JOIN files USING (file_key) WHERE NOT is_bad
    UNION SELECT snapshot_id, 'load', song_id FROM song
    UNION SELECT snapshot_id, 'rejected', file_key FROM files WHERE file_key IN ({_BAD_FILES})
)
SELECT times.*,
       CASE WHEN loaded_at NOTNULL THEN NULL WHEN staged_at NOTNULL THEN 'load'
            WHEN landed_at NOTNULL THEN 'staging' WHEN fetched_at NOTNULL THEN 'landing'
            ELSE 'fetch' END AS lost_stage,
       CASE WHEN landed_at > fetched_at + INTERVAL 1 HOUR THEN 'landing'
            WHEN staged_at > landed_at + INTERVAL 1 HOUR THEN 'staging'
            WHEN loaded_at > staged_at + INTERVAL 1 HOUR THEN 'load' END AS delayed_stage,
       count(id) FILTER (stage = 'fetch') AS songs_fetched,
       count(id) FILTER (stage = 'landing') AS songs_landed,
       count(id) FILTER (stage = 'staging') AS songs_staged,
       count(id) FILTER (stage = 'load') AS songs_loaded,
       count(id) FILTER (stage = 'rejected') AS rejected_files
FROM times LEFT JOIN sightings USING (snapshot_id) GROUP BY ALL
"""

SNAPSHOT_FIELD_CENSUS = f"""
WITH RECURSIVE nodes AS (
    SELECT snapshot_id, snapshot_at::DATE AS snapshot_date, '$' AS path, payload AS node
    FROM {SNAPSHOT_PLAYLISTS}
    UNION ALL
    SELECT snapshot_id, snapshot_date,
           path || coalesce('.' || unnest(json_keys(node)), '[]'),
           unnest(if(json_type(node) = 'OBJECT', node -> '$.*', node -> '$[*]'))
    FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')
), counted AS (
    SELECT snapshot_date, path,
           CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
                WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
           count(*) AS value_count, count(DISTINCT snapshot_id) AS snapshot_count
    FROM nodes GROUP BY ALL
)
SELECT *, min(snapshot_date) OVER (PARTITION BY path, json_type) AS first_seen FROM counted
"""


def _repair_report_sql(entity: Entity) -> str:
    conversions_by_type = {TEXT: "nullif({}, 'NULL')", DATE: "{}::DATE"}
    select_list = ", ".join(
        conversions_by_type.get(field.dataType, "{}").format(field.name)
        for field in entity.schema
    )
    return f"""(
    WITH stored AS (SELECT snapshot_id AS id, {", ".join(entity.columns)} FROM {entity.table}),
         expected AS (SELECT snapshot_id AS id, {select_list} FROM {SNAPSHOT_RECORDS[entity]}),
         surplus AS (FROM stored EXCEPT ALL FROM expected),
         missing AS (FROM expected EXCEPT ALL FROM stored)
    SELECT *, if(surplus_rows + missing_rows = 0, 'kept', 'reloaded') AS action,
           rows_before - surplus_rows + missing_rows AS rows_after
    FROM (SELECT snapshot_id, '{entity.table}' AS table_name,
                 (SELECT count(*) FROM stored WHERE id = snapshot_id) AS rows_before,
                 (SELECT count(*) FROM surplus WHERE id = snapshot_id) AS surplus_rows,
                 (SELECT count(*) FROM missing WHERE id = snapshot_id) AS missing_rows
          FROM {SNAPSHOT_DOCUMENTS} WHERE document IS NOT NULL)
    )"""


REPAIR_WAREHOUSE = (
    f"{_WITH_TRACED} FROM ({' UNION ALL '.join(map(_repair_report_sql, ENTITIES))})"
)
