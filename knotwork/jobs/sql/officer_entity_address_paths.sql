WITH labels AS (
    SELECT DISTINCT ON (id) id, node_type, display_name FROM nodes ORDER BY ALL
),
seats AS (SELECT source_id, target_id FROM edges WHERE edge_type = 'registered_address')
SELECT DISTINCT o.id AS officer_id, e.id AS entity_id, a.id AS address_id,
       o.display_name AS officer_name, e.display_name AS entity_name,
       a.display_name AS address_name,
       EXISTS (FROM seats home WHERE home.source_id = o.id AND home.target_id = a.id)
           AS officer_at_address
FROM edges post
JOIN seats ON seats.source_id = post.target_id
JOIN labels o ON o.id = post.source_id
JOIN labels e ON e.id = post.target_id
JOIN labels a ON a.id = seats.target_id
WHERE post.edge_type = 'officer_of'
