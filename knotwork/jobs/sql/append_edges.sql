WITH fresh (source_id, target_id, edge_type) AS (
    SELECT node_id_start, node_id_end, rel_type
    FROM export_relationships
    WHERE node_id_start IS NOT NULL AND node_id_end IS NOT NULL
    EXCEPT
    SELECT source_id, target_id, edge_type FROM edges
)
SELECT (SELECT coalesce(max(id), 0) FROM edges)
           + row_number() OVER (ORDER BY source_id, target_id, edge_type) AS id,
       *
FROM fresh
