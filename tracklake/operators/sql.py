"""DuckDB SQL equivalents of the shared operators, as subqueries for each job's ``sql`` module."""

from tracklake.schemas import ALBUM, ARTIST, DATE, INT, SONG, Entity

NEWEST_FIRST = "snapshot_at DESC, snapshot_id DESC, loaded_at DESC"

CURRENT_SONGS = f"""(
    SELECT * FROM song WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY {NEWEST_FIRST}) = 1
)"""

CURRENT_ALBUMS = f"""(
    SELECT * FROM album WHERE album_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY {NEWEST_FIRST}) = 1
)"""

CURRENT_ARTISTS = f"""(
    SELECT * FROM artist WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY {NEWEST_FIRST}, artist_name NULLS LAST) = 1
)"""

SNAPSHOT_DOCUMENTS = """(
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body::JSON END AS document
    FROM raw_snapshots
)"""

SNAPSHOT_PLAYLISTS = f"""(
    SELECT snapshot_id, snapshot_at,
           (generate_subscripts(json_keys(document), 1) - 1)::INT AS playlist_pos,
           unnest(json_keys(document)) AS playlist_name,
           unnest(json_extract(document, '$.*')) AS payload
    FROM {SNAPSHOT_DOCUMENTS}
)"""

SNAPSHOT_ITEMS = f"""(
    SELECT * EXCLUDE (items),
           (generate_subscripts(items, 1) - 1)::INT AS item_pos, unnest(items) AS item
    FROM (SELECT * EXCLUDE (payload), json_extract(payload, '$.items[*]') AS items
          FROM {SNAPSHOT_PLAYLISTS})
)"""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO 8601 instant into a UTC timestamp."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
        THEN make_timestamp(epoch_us(TRY_CAST({expr} AS TIMESTAMPTZ))) END"""


_SONG_OCCURRENCES = f"""(
    SELECT snapshot_id, snapshot_at, [playlist_pos, item_pos] AS place,
           item ->> '$.track.id' AS song_id,
           item ->> '$.track.name' AS song_name,
           (item ->> '$.track.duration_ms')::INT AS duration_ms,
           item ->> '$.track.external_urls.web' AS url,
           (item ->> '$.track.popularity')::INT AS popularity,
           {parse_timestamp_sql("(item ->> '$.added_at')")} AS song_added,
           item ->> '$.track.album.id' AS album_id,
           item ->> '$.track.album.artists[0].id' AS artist_id
    FROM {SNAPSHOT_ITEMS} WHERE json_type(item, '$.track') = 'OBJECT'
)"""

_ALBUM_OCCURRENCES = rf"""(
    SELECT snapshot_id, snapshot_at, [playlist_pos, item_pos] AS place,
           item ->> '$.track.album.id' AS album_id,
           item ->> '$.track.album.name' AS name,
           CASE WHEN day BETWEEN '1677-09-22' AND '2262-04-11' THEN day END AS release_date,
           (item ->> '$.track.album.total_tracks')::INT AS total_tracks,
           item ->> '$.track.album.external_urls.web' AS url
    FROM (SELECT *, item ->> '$.track.album.release_date' AS released,
                 CASE WHEN regexp_full_match(released, '\d{{4}}(-\d\d){{0,2}}')
                      THEN TRY_CAST((released || '-01-01')[:10] AS DATE) END AS day
          FROM {SNAPSHOT_ITEMS} WHERE json_type(item, '$.track.album') = 'OBJECT')
)"""

_ARTIST_OCCURRENCES = f"""(
    SELECT snapshot_id, snapshot_at, [playlist_pos, item_pos, credit_pos] AS place,
           credit ->> 'id' AS artist_id,
           credit ->> 'name' AS artist_name,
           credit ->> 'href' AS external_url
    FROM (SELECT *, json_extract(item, '$.track.artists[*]') AS credits,
                 generate_subscripts(credits, 1) AS credit_pos, unnest(credits) AS credit
          FROM {SNAPSHOT_ITEMS})
    WHERE json_type(credit) = 'OBJECT'
)"""


def _first_occurrences_sql(occurrences: str, entity: Entity) -> str:
    return f"""(
        SELECT * EXCLUDE (place) FROM {occurrences}
        QUALIFY row_number() OVER (PARTITION BY snapshot_id, {entity.id_column} ORDER BY place) = 1
    )"""


SNAPSHOT_SONGS = _first_occurrences_sql(_SONG_OCCURRENCES, SONG)
SNAPSHOT_ALBUMS = _first_occurrences_sql(_ALBUM_OCCURRENCES, ALBUM)
SNAPSHOT_ARTISTS = _first_occurrences_sql(_ARTIST_OCCURRENCES, ARTIST)

ROUTED_FILES = """(
    SELECT *, CASE WHEN starts_with(file_key, 'transformed_data/songs_data/') THEN 'song'
                   WHEN starts_with(file_key, 'transformed_data/album_data/') THEN 'album'
                   WHEN starts_with(file_key, 'transformed_data/artist_data/') THEN 'artist'
              END AS table_name
    FROM staged_files
)"""

SPLIT_RECORDS = rf"""(
    SELECT file_key, table_name, modified_at, record_no,
           [nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                        ELSE nullif(field, '') END, 'NULL')
            FOR field IN [trim(padded, ' ') FOR padded IN
                          regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)]] AS fields
    FROM (SELECT *, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
          FROM (SELECT * EXCLUDE (body), regexp_extract_all(body, '(?:"[^"]*"|[^"\n])+') AS records
                FROM {ROUTED_FILES}))
    WHERE record_no > 1
)"""


def _validated_records_sql(entity: Entity) -> str:
    """Return SQL that casts staged records and adds ``is_bad``, ``is_header``, ``bad_column``."""
    projections, cast_checks = [], []
    for position, column in enumerate(entity.schema, start=1):
        value = field = f"fields[{position}]"
        if column.dataType == INT:
            value = rf"TRY_CAST(regexp_extract({field}, '^[+-]?\d+$') AS INT)"
        elif column.dataType == DATE:
            date_text = (
                rf"regexp_extract({field}, '^(\d{{4}}-\d\d-\d\d)( [\d:.+]+)?$', 1)"
            )
            value = f"TRY_CAST({date_text} AS DATE)"
        projections.append(f"{value} AS {column.name}")
        cast_checks.append(
            f"WHEN {field} IS NOT NULL AND {column.name} IS NULL THEN '{column.name}'"
        )
    column_count = len(entity.columns)
    return f"""(
        SELECT file_key, table_name, modified_at, record_no, {", ".join(projections)},
               CASE WHEN len(fields) <> {column_count} THEN NULL {" ".join(cast_checks)} END AS bad_column,
               len(fields) <> {column_count} OR bad_column IS NOT NULL AS is_bad,
               fields IS NOT DISTINCT FROM {entity.columns} AS is_header
        FROM {SPLIT_RECORDS} WHERE table_name = '{entity.table}'
    )"""


STAGED_RECORDS = {
    entity: _validated_records_sql(entity) for entity in (SONG, ALBUM, ARTIST)
}

ACCEPTED_RECORDS = {
    entity: f"(SELECT * FROM {records} QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY file_key))"
    for entity, records in STAGED_RECORDS.items()
}
