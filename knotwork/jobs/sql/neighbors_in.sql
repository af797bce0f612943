SELECT target_id AS seed_id, 'in' AS direction, 'in' AS side, e.id AS edge_id, edge_type,
       source_id, target_id, n.id AS neighbor_id, node_type AS neighbor_type,
       display_name AS neighbor_name
FROM edges e JOIN nodes n ON n.id = source_id
WHERE target_id IS NOT NULL
