SELECT id, source_id, target_id, edge_type,
       CASE WHEN source_id IS NULL OR target_id IS NULL THEN 'null_end'
            WHEN edge_type IS NULL THEN 'null_type'
            WHEN source_id NOT IN (SELECT id FROM nodes) OR target_id NOT IN (SELECT id FROM nodes)
            THEN 'unknown_end'
            ELSE 'accepted' END AS outcome
FROM edges
