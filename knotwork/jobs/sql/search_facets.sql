WITH matches AS (SELECT * FROM nodes WHERE contains(lower(display_name), 'capital'))
SELECT 'all' AS facet, NULL::VARCHAR AS facet_value, count(*) AS match_rows,
       count(DISTINCT id) AS match_ids
FROM matches
UNION ALL SELECT 'node_type', node_type, count(*), count(DISTINCT id) FROM matches GROUP BY 2
UNION ALL SELECT 'jurisdiction', jurisdiction, count(*), count(DISTINCT id) FROM matches GROUP BY 2
UNION ALL SELECT 'status', status, count(*), count(DISTINCT id) FROM matches GROUP BY 2
UNION ALL SELECT 'dataset', dataset, count(*), count(DISTINCT id) FROM matches GROUP BY 2
