SELECT 'repeated_node_id' AS check_name, count(*) AS violations
FROM (SELECT id FROM nodes GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'conflicting_node_id', count(*)
FROM (SELECT id FROM nodes GROUP BY id HAVING count(DISTINCT [node_type, display_name]) > 1)
UNION ALL
SELECT 'null_node_type', count(*) FROM nodes WHERE node_type IS NULL
UNION ALL
SELECT 'negative_node_id', count(DISTINCT id) FROM nodes WHERE id < 0
UNION ALL
SELECT 'isolated_node', count(*)
FROM (SELECT id FROM nodes EXCEPT SELECT source_id FROM edges EXCEPT SELECT target_id FROM edges)
UNION ALL
SELECT 'null_edge_type', count(*) FROM edges WHERE edge_type IS NULL
UNION ALL
SELECT 'null_end', count(*) FROM edges WHERE source_id IS NULL OR target_id IS NULL
UNION ALL
SELECT 'dangling_edge', count(*)
FROM edges
WHERE (source_id IS NOT NULL AND source_id NOT IN (SELECT id FROM nodes))
   OR (target_id IS NOT NULL AND target_id NOT IN (SELECT id FROM nodes))
UNION ALL
SELECT 'self_loop', count(*) FROM edges WHERE source_id = target_id
UNION ALL
SELECT 'repeated_link', (SELECT count(*) FROM edges) - count(*)
FROM (SELECT DISTINCT source_id, target_id, edge_type FROM edges)
