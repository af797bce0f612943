WITH newcomers AS (
    SELECT DISTINCT node_id, node_type,
           trim(regexp_replace(lower(name), '[\s\v]+', ' ', 'g'), ' ') AS name_key
    FROM (
        SELECT node_id, name, 'officer' AS node_type FROM export_officers
        UNION ALL
        SELECT node_id, name, 'entity' FROM export_entities
    )
    WHERE node_id NOT IN (SELECT id FROM nodes)
),
known AS (
    SELECT id, node_type,
           trim(regexp_replace(lower(display_name), '[\s\v]+', ' ', 'g'), ' ') AS name_key
    FROM nodes
)
SELECT node_id, node_type, name_key, count(DISTINCT id) AS match_count, min(id) AS first_match_id
FROM newcomers LEFT JOIN known USING (node_type, name_key)
WHERE name_key <> ''
GROUP BY ALL
