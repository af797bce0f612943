WITH RECURSIVE seeds AS (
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
),
walks (seed_id, direction, depth, node_id, hop) AS (
    SELECT seed_id, direction, depth, seed_id, 0 FROM seeds
    UNION
    SELECT w.seed_id, direction, depth, neighbor_id, hop + 1
    FROM walks w JOIN steps s ON s.seed_id = node_id AND side = direction
    WHERE hop < depth AND neighbor_id IN (SELECT id FROM nodes)
)
SELECT seed_id, direction, node_id, min(hop) AS hop
FROM walks
WHERE hop = 1 OR (hop > 1 AND node_id <> seed_id)
GROUP BY ALL
