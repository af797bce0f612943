SELECT id, node_type, display_name, status, updated_at
FROM nodes
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, node_type, display_name, status
) = 1
