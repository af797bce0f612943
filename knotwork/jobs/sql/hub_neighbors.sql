WITH steps AS (
    SELECT source_id AS seed_id, 'out' AS side, target_id AS neighbor_id, * RENAME (id AS edge_id)
    FROM edges
    UNION ALL
    SELECT target_id, 'in', source_id, * FROM edges
)
SELECT seed_id, side, edge_id, edge_type, source_id, target_id, neighbor_id,
       node_type AS neighbor_type, display_name AS neighbor_name
FROM steps JOIN nodes ON nodes.id = neighbor_id
WHERE seed_id = (
    SELECT seed_id FROM steps WHERE seed_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
