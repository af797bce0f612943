SELECT 'nodes' AS table_name,
       (SELECT count(*) FROM nodes) AS row_count,
       (SELECT count(*) FROM (DESCRIBE nodes))::INTEGER AS column_count
UNION ALL
SELECT 'edges', (SELECT count(*) FROM edges), (SELECT count(*) FROM (DESCRIBE edges))::INTEGER
