WITH labels AS (
    SELECT DISTINCT ON (id) id, node_type, display_name FROM nodes ORDER BY ALL
),
delivered AS (
    SELECT node_id AS id, nullif(name, '') AS display_name, node_type
    FROM (
        SELECT node_id, name, 'entity' AS node_type FROM export_entities
        UNION ALL SELECT node_id, name, 'officer' FROM export_officers
        UNION ALL SELECT node_id, name, 'intermediary' FROM export_intermediaries
        UNION ALL SELECT node_id, address, 'address' FROM export_addresses
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY node_type, display_name) = 1
)
SELECT coalesce(d.id, s.id) AS id,
       if(d.id IS NULL, s.display_name, d.display_name) AS display_name,
       if(d.id IS NULL, s.node_type, d.node_type) AS node_type,
       CASE WHEN s.id IS NULL THEN 'insert'
            WHEN d.id IS NULL THEN 'keep'
            WHEN d.display_name IS NOT DISTINCT FROM s.display_name AND d.node_type = s.node_type
            THEN 'same'
            ELSE 'update' END AS action,
       CASE WHEN action = 'update' THEN s.display_name END AS previous_name
FROM labels s FULL JOIN delivered d ON d.id = s.id
