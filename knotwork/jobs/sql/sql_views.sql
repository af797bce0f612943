SELECT table_name, dataset, count(*) AS row_count
FROM (SELECT 'nodes' AS table_name, dataset FROM nodes UNION ALL SELECT 'edges', dataset FROM edges)
GROUP BY ALL
