SELECT 'nodes' AS table_name, count(*) AS row_count FROM nodes
UNION ALL
SELECT 'edges', count(*) FROM edges
