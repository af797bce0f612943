WITH steps AS (
    SELECT source_id AS seed_id, 'out' AS side, target_id AS neighbor_id, * RENAME (id AS edge_id)
    FROM edges
    UNION ALL
    SELECT target_id, 'in', source_id, * FROM edges
)
SELECT seed_id, node_type, count(*) FILTER (side = 'out') AS out_count,
       count(*) FILTER (side = 'in') AS in_count, count(*) AS both_count
FROM steps JOIN nodes ON nodes.id = neighbor_id
WHERE seed_id IS NOT NULL AND node_type IS NOT NULL
GROUP BY ALL
