"""All-pairs DuckDB reference queries for the near-duplicate and benchmark contamination jobs."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS word
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(word) - 3, 2)),
                                 lambda i: array_to_string(word[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(word) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
), components AS (
    SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents JOIN components USING (doc_id) LEFT JOIN sizes USING (doc_id)
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS word FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
           unnest(list_transform(range(1, greatest(len(word) - 3, 2)),
                                 lambda i: array_to_string(word[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(word) >= 5
), phrases AS (
    SELECT DISTINCT is_item, id, ' ' || array_to_string(word, ' ') || ' ' AS phrase
    FROM words WHERE len(word) > 0 AND (len(word) < 5 OR NOT is_item)
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS n FROM shingles WHERE is_item
), leaks AS (
    SELECT shingles.id AS doc_id, count(*) / items.n AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY shingles.id, items.id, items.n HAVING count(*) / items.n >= 0.75
    UNION ALL
    SELECT whole.id, 1 FROM phrases whole JOIN phrases item ON contains(whole.phrase, item.phrase)
    WHERE item.is_item AND NOT whole.is_item
), found AS (
    SELECT doc_id, count(*) AS n_items, max(containment) AS containment FROM leaks GROUP BY doc_id
)
SELECT doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items,
       coalesce(containment, 0) AS containment
FROM documents LEFT JOIN found USING (doc_id)
"""
