WITH hits AS (
    SELECT DISTINCT term_id, id
    FROM (SELECT *, trim(regexp_replace(lower(term), '[\s\v]+', ' ', 'g'), ' ') AS k FROM watchlist)
    JOIN nodes ON k = trim(regexp_replace(lower(display_name), '[\s\v]+', ' ', 'g'), ' ')
    WHERE k <> ''
),
steps AS (
    SELECT source_id AS seed_id, 'out' AS side, target_id AS neighbor_id, * RENAME (id AS edge_id)
    FROM edges
    UNION ALL
    SELECT target_id, 'in', source_id, * FROM edges
)
SELECT DISTINCT seed_id AS watched_id, side, neighbor_id AS other_id, edge_type
FROM steps
WHERE seed_id IN (SELECT id FROM hits) AND neighbor_id IS NOT NULL
