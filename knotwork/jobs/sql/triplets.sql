SELECT e.id AS edge_id, edge_type, source_id, s.display_name AS source_name, target_id,
       t.display_name AS target_name
FROM edges e
JOIN nodes s ON s.id = source_id AND s.node_type = 'officer'
JOIN nodes t ON t.id = target_id AND t.node_type = 'entity' AND t.jurisdiction = 'XVM'
