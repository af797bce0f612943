WITH labels AS (
    SELECT DISTINCT ON (id) id, node_type, display_name FROM nodes ORDER BY ALL
),
ties AS (
    SELECT e.*, s.display_name AS source_name, t.display_name AS target_name
    FROM edges e JOIN labels s ON s.id = source_id JOIN labels t ON t.id = target_id
),
agents AS (
    SELECT * FROM ties WHERE edge_type = 'intermediary_of'
    QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY start_date DESC, id DESC) = 1
),
seats AS (
    SELECT * FROM ties WHERE edge_type = 'registered_address'
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY start_date DESC, id DESC) = 1
)
SELECT n.id, n.display_name,
       (SELECT count(DISTINCT source_id) FROM ties
        WHERE target_id = n.id AND edge_type = 'officer_of') AS officer_count,
       (SELECT count(DISTINCT source_id) FROM ties
        WHERE target_id = n.id AND edge_type = 'shareholder_of') AS shareholder_count,
       agents.source_id AS intermediary_id, agents.source_name AS intermediary_name,
       seats.target_id AS address_id, seats.target_name AS address_name
FROM labels n
LEFT JOIN agents ON agents.target_id = n.id
LEFT JOIN seats ON seats.source_id = n.id
WHERE n.id IN (SELECT id FROM nodes WHERE node_type = 'entity')
