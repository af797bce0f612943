WITH hits AS (
    SELECT DISTINCT term_id, id
    FROM (SELECT *, trim(regexp_replace(lower(term), '[\s\v]+', ' ', 'g'), ' ') AS k FROM watchlist)
    JOIN nodes ON k = trim(regexp_replace(lower(display_name), '[\s\v]+', ' ', 'g'), ' ')
    WHERE k <> ''
),
labels AS (
    SELECT DISTINCT ON (id) id, node_type, display_name FROM nodes ORDER BY ALL
),
steps AS (
    SELECT source_id AS seed_id, 'out' AS side, target_id AS neighbor_id, * RENAME (id AS edge_id)
    FROM edges
    UNION ALL
    SELECT target_id, 'in', source_id, * FROM edges
)
SELECT term_id, hits.id AS hit_id, neighbor_id, node_type AS neighbor_type,
       display_name AS neighbor_name, count(*) FILTER (side = 'out') AS out_edges,
       count(*) FILTER (side = 'in') AS in_edges
FROM hits JOIN steps ON seed_id = hits.id JOIN labels ON labels.id = neighbor_id
GROUP BY ALL
