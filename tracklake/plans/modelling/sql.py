"""DuckDB reference queries for the feature jobs and baselines."""

from tracklake.operators.sql import CURRENT_SONGS
from tracklake.plans.modelling.examples import EXAMPLE_COLUMNS

TRAINING_FRAME = """
SELECT DISTINCT song_id, song_name, duration_ms, popularity, song_added, name AS album_name,
       release_date, total_tracks, artist_name
FROM song
JOIN (SELECT DISTINCT album_id, name, release_date, total_tracks FROM album) USING (album_id)
JOIN (SELECT DISTINCT artist_id, artist_name FROM artist) USING (artist_id)
"""

FILL_MISSING = f"""
SELECT coalesce(song_id, '0') AS song_id, coalesce(song_name, '0') AS song_name,
       coalesce(duration_ms, 0) AS duration_ms, coalesce(popularity, 0) AS popularity,
       coalesce(song_added, DATE '1970-01-01') AS song_added,
       coalesce(album_name, '0') AS album_name,
       coalesce(release_date, DATE '1970-01-01') AS release_date,
       coalesce(total_tracks, 0) AS total_tracks, coalesce(artist_name, '0') AS artist_name
FROM ({TRAINING_FRAME})
"""


def _scaled(expr: str) -> str:
    low = f"min({expr}) OVER ()"
    high = f"max({expr}) OVER ()"
    return f"coalesce(({expr} - {low}) / nullif({high} - {low}, 0), 0)"


TRAINING_NULL_PROFILE = f"WITH frame AS ({TRAINING_FRAME}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
               count(*) AS row_count
        FROM frame""" for name in EXAMPLE_COLUMNS
)

SONG_FEATURES = f"""
SELECT song_id, album_name, artist_name, popularity, year(song_added)::INT AS song_added_year,
       year(release_date)::INT AS release_year, month(release_date)::INT AS release_month,
       {_scaled("duration_ms::DOUBLE")} AS duration_ms_scaled,
       {_scaled("total_tracks::DOUBLE")} AS total_tracks_scaled,
       {_scaled("(duration_ms / 60000)")} AS duration_minutes_scaled
FROM ({FILL_MISSING})
"""

CATEGORY_INDICATORS = f"""
SELECT column_name, category,
       CASE WHEN kept THEN column_name || '_' || category END AS feature_name,
       CASE WHEN kept THEN 5 + row_number() OVER (PARTITION BY kept ORDER BY column_name, category)
       END AS feature_index,
       row_count
FROM (SELECT column_name, category, count(*) AS row_count,
             category > min(category) OVER (PARTITION BY column_name) AS kept
      FROM (SELECT unnest(['album_name', 'artist_name']) AS column_name,
                   unnest([album_name, artist_name]) AS category
            FROM ({FILL_MISSING}))
      GROUP BY column_name, category)
"""

FEATURE_MATRIX = f"""
WITH indicators AS ({CATEGORY_INDICATORS})
SELECT * FROM (
    SELECT song_id, popularity AS label,
           unnest([0, 1, 2, 3, 4, 5, albums.feature_index, artists.feature_index]) AS feature_index,
           unnest([duration_ms_scaled, total_tracks_scaled, song_added_year, release_year,
                   release_month, duration_minutes_scaled, 1, 1]) AS feature_value
    FROM ({SONG_FEATURES})
    JOIN indicators AS albums ON albums.column_name = 'album_name' AND albums.category = album_name
    JOIN indicators AS artists
        ON artists.column_name = 'artist_name' AND artists.category = artist_name)
WHERE feature_index IS NOT NULL AND feature_value <> 0
"""

BASELINE_METRICS = " UNION ALL ".join(f"""
    SELECT '{group}_mean' AS baseline, count(*) AS song_count,
           avg((popularity - predicted) ** 2) AS mse, 1 - mse / nullif(var_pop(popularity), 0) AS r2
    FROM (SELECT popularity,
                 CASE WHEN {group}_id IS NOT NULL AND count(*) OVER peers > 1
                      THEN (sum(popularity) OVER peers - popularity) / (count(*) OVER peers - 1)
                      ELSE avg(popularity) OVER () END AS predicted
          FROM {CURRENT_SONGS} WHERE popularity IS NOT NULL
          WINDOW peers AS (PARTITION BY {group}_id))
    """ for group in ("album", "artist"))
