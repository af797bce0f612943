WITH RECURSIVE twins AS (
    SELECT unnest([source_id, target_id]) AS id, unnest([target_id, source_id]) AS twin_id
    FROM edges
    WHERE edge_type = 'same_as' AND source_id <> target_id
),
connected (id, twin_id) AS (
    FROM twins
    UNION
    SELECT c.id, t.twin_id FROM connected c JOIN twins t ON t.id = c.twin_id
),
clusters AS (SELECT id, min(twin_id) AS least_id FROM connected GROUP BY id)
SELECT id, least_id AS canonical_id, count(*) OVER (PARTITION BY least_id) AS cluster_size
FROM clusters
