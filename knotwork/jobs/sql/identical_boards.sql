WITH posts AS (
    SELECT DISTINCT source_id AS officer_id, target_id AS entity_id
    FROM edges
    WHERE edge_type = 'officer_of' AND source_id IS NOT NULL AND target_id IS NOT NULL
),
boards AS (SELECT entity_id, list(officer_id ORDER BY officer_id) AS board FROM posts GROUP BY 1)
SELECT entity_id, min(entity_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
       len(board) AS board_size
FROM boards
WHERE len(board) >= 2
WINDOW alike AS (PARTITION BY board)
QUALIFY group_size >= 2
