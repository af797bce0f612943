SELECT row_number() OVER (ORDER BY node_id_start, node_id_end, rel_type) AS id,
       node_id_start AS source_id, node_id_end AS target_id, rel_type AS edge_type
FROM export_relationships
