WITH seeds AS (
    SELECT CASE WHEN regexp_full_match(node_ref, '[0-9]+') THEN try(node_ref::BIGINT) END
               AS seed_id,
           coalesce(direction, 'both') AS direction, max(coalesce(max_depth, 1)) AS depth
    FROM node_requests
    WHERE endpoint = 'neighbors'
    GROUP BY 1, 2
),
steps AS (
    SELECT source_id AS seed_id, 'out' AS side, target_id AS neighbor_id, * RENAME (id AS edge_id)
    FROM edges
    UNION ALL
    SELECT target_id, 'in', source_id, * FROM edges
)
SELECT seed_id, direction, edge_id AS id, edge_type AS type, source_id AS source,
       target_id AS target
FROM seeds JOIN steps USING (seed_id) JOIN nodes ON nodes.id = neighbor_id
WHERE direction IN (side, 'both')
