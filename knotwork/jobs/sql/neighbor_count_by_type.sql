WITH seeds AS (
    SELECT DISTINCT coalesce(direction, 'both') AS direction,
           CASE WHEN regexp_full_match(node_ref, '[0-9]+') THEN try(node_ref::BIGINT) END AS seed_id
    FROM node_requests
    WHERE endpoint = 'count'
),
steps AS (
    SELECT source_id AS seed_id, 'out' AS side, target_id AS neighbor_id, * RENAME (id AS edge_id)
    FROM edges
    UNION ALL
    SELECT target_id, 'in', source_id, * FROM edges
)
SELECT seed_id, direction, node_type, count(*) AS edge_count
FROM seeds JOIN steps USING (seed_id) JOIN nodes ON nodes.id = neighbor_id
WHERE direction IN (side, 'both') AND node_type IS NOT NULL
GROUP BY ALL
