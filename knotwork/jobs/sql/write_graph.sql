SELECT table_name, row_type, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT 'nodes' AS table_name, node_type AS row_type, id FROM nodes
    UNION ALL
    SELECT 'edges', edge_type, id FROM edges
)
GROUP BY ALL
