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
SELECT coalesce(s.least_id, source_id) AS source_id, coalesce(t.least_id, target_id) AS target_id,
       edge_type, count(*) AS edge_count,
       count(*) FILTER (s.least_id <> s.id OR t.least_id <> t.id) AS rewired_count,
       min(e.id) AS first_edge_id
FROM edges e LEFT JOIN clusters s ON s.id = source_id LEFT JOIN clusters t ON t.id = target_id
WHERE edge_type IS DISTINCT FROM 'same_as' AND source_id IS NOT NULL AND target_id IS NOT NULL
GROUP BY 1, 2, 3
