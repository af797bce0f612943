WITH RECURSIVE adjacency (id, neighbor_id) AS (
    SELECT *
    FROM (SELECT source_id a, target_id b FROM edges UNION SELECT target_id, source_id FROM edges)
    WHERE a <> b AND a IN (SELECT id FROM nodes) AND b IN (SELECT id FROM nodes)
),
components (id, component_id) USING KEY (id) AS (
    SELECT DISTINCT id, id FROM nodes
    UNION ALL
    SELECT neighbor_id, min(c.component_id)
    FROM components c
    JOIN adjacency a ON a.id = c.id
    JOIN recurring.components so_far ON so_far.id = neighbor_id
    WHERE c.component_id < so_far.component_id
    GROUP BY neighbor_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM components
