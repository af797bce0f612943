WITH core AS (SELECT id FROM nodes WHERE node_type = 'entity' AND jurisdiction = 'XOS'),
adjacency (id, neighbor_id) AS (
    SELECT *
    FROM (SELECT source_id a, target_id b FROM edges UNION SELECT target_id, source_id FROM edges)
    WHERE a <> b AND a IN (SELECT id FROM nodes) AND b IN (SELECT id FROM nodes)
),
members AS (
    SELECT id, id IN (FROM core) AS is_core
    FROM (FROM core UNION SELECT neighbor_id FROM adjacency WHERE id IN (FROM core))
)
SELECT 'nodes' AS table_name, id, is_core FROM members
UNION ALL
SELECT 'edges', e.id, s.is_core OR t.is_core
FROM edges e JOIN members s ON s.id = source_id JOIN members t ON t.id = target_id
