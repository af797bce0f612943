WITH labels AS (
    SELECT DISTINCT ON (id) id, node_type, display_name FROM nodes ORDER BY ALL
)
SELECT seat.target_id AS address_id, display_name AS address_name,
       count(DISTINCT seat.source_id) AS entity_count,
       count(DISTINCT post.source_id) AS officer_count
FROM edges seat
JOIN labels ON labels.id = seat.target_id
LEFT JOIN edges post ON post.target_id = seat.source_id AND post.edge_type = 'officer_of'
WHERE seat.edge_type = 'registered_address'
  AND seat.source_id IN (SELECT id FROM nodes WHERE node_type = 'entity')
GROUP BY ALL
HAVING entity_count >= 10
