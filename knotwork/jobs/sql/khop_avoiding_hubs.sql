WITH RECURSIVE seeds AS (
    SELECT CASE WHEN regexp_full_match(node_ref, '[0-9]+') THEN try(node_ref::BIGINT) END
               AS seed_id,
           coalesce(direction, 'both') AS direction, max(coalesce(max_depth, 1)) AS depth
    FROM node_requests
    WHERE endpoint = 'neighbors'
    GROUP BY 1, 2
),
adjacency (id, neighbor_id) AS (
    SELECT *
    FROM (SELECT source_id a, target_id b FROM edges UNION SELECT target_id, source_id FROM edges)
    WHERE a <> b AND a IN (SELECT id FROM nodes) AND b IN (SELECT id FROM nodes)
),
hubs AS (SELECT id FROM adjacency GROUP BY id HAVING count(*) > 25),
walks (seed_id, depth, node_id, hop) AS (
    SELECT seed_id, depth, seed_id, 0 FROM seeds WHERE direction = 'both'
    UNION
    SELECT seed_id, depth, neighbor_id, hop + 1
    FROM (SELECT * FROM walks WHERE hop < depth AND (hop = 0 OR node_id NOT IN (FROM hubs)))
    JOIN adjacency ON id = node_id
)
SELECT seed_id, node_id, min(hop) AS hop, node_id IN (FROM hubs) AS is_hub
FROM walks
WHERE node_id <> seed_id
GROUP BY seed_id, node_id
