WITH typed AS (SELECT id FROM nodes WHERE node_type IS NOT NULL)
SELECT 'nodes' AS table_name, id, 'null_type' AS reason FROM nodes WHERE node_type IS NULL
UNION ALL
SELECT 'nodes', id, 'repeated_id' FROM typed QUALIFY row_number() OVER (PARTITION BY id) > 1
UNION ALL
SELECT 'edges', id, reason
FROM (
    SELECT id,
           CASE WHEN edge_type IS NULL THEN 'null_type'
                WHEN source_id IS NULL OR target_id IS NULL THEN 'null_end'
                WHEN source_id NOT IN (FROM typed) THEN 'missing_source'
                WHEN target_id NOT IN (FROM typed) THEN 'missing_target' END AS reason
    FROM edges
)
WHERE reason IS NOT NULL
