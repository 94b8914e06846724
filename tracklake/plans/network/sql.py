"""DuckDB reference queries for the artist network analyses."""

_ARTIST_GRAPH_CTES = """
credits AS (
    SELECT unnest(artists).id AS artist_id, artists
    FROM (SELECT unnest(payload.items).track.artists AS artists FROM playlist_fetches)
), links AS (
    SELECT DISTINCT * FROM (SELECT artist_id, unnest(artists).id AS other_id FROM credits)
    WHERE artist_id <> other_id
), artists AS (
    SELECT artist_id, count(other_id) AS collaborators
    FROM (SELECT DISTINCT artist_id FROM credits WHERE artist_id IS NOT NULL)
    LEFT JOIN links USING (artist_id) GROUP BY ALL
)"""

ARTIST_CREDITS = """
SELECT artist_id, count(DISTINCT track.id) AS song_count,
       count(DISTINCT track.id) FILTER (track.album.artists[1].id = artist_id) AS own_songs,
       song_count - own_songs AS guest_songs, count(DISTINCT playlist_id) AS playlist_count
FROM (SELECT *, unnest(track.artists).id AS artist_id
      FROM (SELECT playlist_id, unnest(payload.items).track AS track FROM playlist_fetches))
WHERE track.id IS NOT NULL AND artist_id IS NOT NULL GROUP BY artist_id
"""

COLLABORATION_GROUPS = f"""
WITH RECURSIVE {_ARTIST_GRAPH_CTES}, reached AS (
    SELECT artist_id, artist_id AS origin FROM artists
    UNION SELECT other_id, origin FROM reached JOIN links USING (artist_id) WHERE origin < other_id
)
SELECT artist_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, collaborators
FROM (SELECT artist_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN artists USING (artist_id)
"""

_PAGERANK_ITERATION_CTES = "".join(f""", scores_{step + 1} AS MATERIALIZED (
        SELECT artist_id, collaborators,
               (0.15 + 0.85 * coalesce(sum(influence) FILTER (collaborators = 0) OVER (), 0))
                   / count(*) OVER () + 0.85 * coalesce(received, 0) AS influence
        FROM scores_{step}
        LEFT JOIN (SELECT other_id AS artist_id, sum(influence / collaborators) AS received
                   FROM scores_{step} JOIN links USING (artist_id) GROUP BY other_id)
            USING (artist_id)
    )""" for step in range(10))

ARTIST_INFLUENCE = f"""
WITH {_ARTIST_GRAPH_CTES},
scores_0 AS (SELECT *, 1 / count(*) OVER () AS influence FROM artists) {_PAGERANK_ITERATION_CTES}
SELECT * FROM scores_10
"""
