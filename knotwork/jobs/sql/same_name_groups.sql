WITH keyed AS (
    SELECT DISTINCT node_type, id,
           trim(regexp_replace(lower(display_name), '[\s\v]+', ' ', 'g'), ' ') AS name_key
    FROM nodes
)
SELECT node_type, name_key, id, min(id) OVER namesakes AS group_min_id,
       count(*) OVER namesakes AS group_size
FROM keyed
WHERE node_type IS NOT NULL AND name_key <> ''
WINDOW namesakes AS (PARTITION BY node_type, name_key)
QUALIFY group_size > 1
