WITH asked AS (
    SELECT DISTINCT request_id, coalesce(direction, 'both') AS way,
           CASE WHEN regexp_full_match(node_ref, '[0-9]+') THEN try(node_ref::BIGINT) END AS seed_id
    FROM node_requests
    WHERE endpoint = 'count'
),
steps AS (
    SELECT source_id AS seed_id, 'out' AS side, target_id AS neighbor_id, * RENAME (id AS edge_id)
    FROM edges
    UNION ALL
    SELECT target_id, 'in', source_id, * FROM edges
),
counts AS (
    SELECT request_id, node_type, count(*) AS n
    FROM asked JOIN steps USING (seed_id) JOIN nodes ON nodes.id = neighbor_id
    WHERE way IN (side, 'both') AND node_type IS NOT NULL
    GROUP BY ALL
)
SELECT request_id,
       CASE WHEN seed_id IS NULL THEN 'bad_id'
            WHEN way NOT IN ('out', 'in', 'both') THEN 'bad_direction'
            ELSE 'ok' END AS status,
       CASE WHEN status <> 'bad_direction' THEN coalesce(sum(n), 0)::BIGINT END AS total,
       CASE WHEN status <> 'bad_direction'
            THEN coalesce(string_agg(node_type || '=' || n, ',' ORDER BY node_type), '')
       END AS details
FROM asked LEFT JOIN counts USING (request_id)
GROUP BY request_id, seed_id, way
