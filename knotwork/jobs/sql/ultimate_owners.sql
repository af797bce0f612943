WITH RECURSIVE holdings AS (
    SELECT DISTINCT source_id AS holder, target_id AS held
    FROM edges
    WHERE edge_type = 'shareholder_of' AND source_id <> target_id
),
chains (owner_id, entity_id, layers) USING KEY (owner_id, entity_id) AS (
    SELECT holder, held, 1 FROM holdings WHERE holder NOT IN (SELECT held FROM holdings)
    UNION ALL
    SELECT DISTINCT c.owner_id, held, c.layers + 1
    FROM chains c JOIN holdings ON holder = c.entity_id
    ANTI JOIN recurring.chains seen ON seen.owner_id = c.owner_id AND seen.entity_id = held
)
SELECT entity_id, owner_id, layers
FROM (SELECT DISTINCT held AS entity_id FROM holdings) LEFT JOIN chains USING (entity_id)
