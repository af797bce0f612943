WITH seeds AS (
    SELECT CASE WHEN regexp_full_match(node_ref, '[0-9]+') THEN try(node_ref::BIGINT) END
               AS seed_id,
           coalesce(direction, 'both') AS direction, max(coalesce(max_depth, 1)) AS depth
    FROM node_requests
    WHERE endpoint = 'neighbors'
    GROUP BY 1, 2
),
steps AS (
    SELECT source_id AS seed_id, 'out' AS side, target_id AS neighbor_id, * RENAME (id AS edge_id)
    FROM edges
    UNION ALL
    SELECT target_id, 'in', source_id, * FROM edges
),
listed AS (
    SELECT seed_id, direction, neighbor_id, edge_id,
           dense_rank() OVER (PARTITION BY seed_id, direction ORDER BY neighbor_id) AS place
    FROM seeds JOIN steps USING (seed_id) JOIN nodes ON nodes.id = neighbor_id
    WHERE direction IN (side, 'both')
)
SELECT seed_id, direction, coalesce((place - 1) // 1000, 0) AS piece,
       count(DISTINCT neighbor_id) AS node_count, count(edge_id) AS edge_count,
       coalesce(array_to_string(list(DISTINCT neighbor_id ORDER BY neighbor_id), ','), '')
           AS node_ids,
       coalesce(string_agg(edge_id, ',' ORDER BY edge_id), '') AS edge_ids
FROM seeds LEFT JOIN listed USING (seed_id, direction)
WHERE seed_id IS NOT NULL
GROUP BY ALL
