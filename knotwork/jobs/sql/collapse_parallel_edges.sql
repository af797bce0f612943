WITH links AS (
    SELECT source_id, target_id, count(*) AS edge_count, min(id) AS first_edge_id,
           coalesce(string_agg(DISTINCT edge_type, ',' ORDER BY edge_type), '') AS edge_types
    FROM edges
    WHERE source_id IS NOT NULL AND target_id IS NOT NULL
    GROUP BY ALL
)
SELECT l.*, l.source_id <> l.target_id AND back.source_id IS NOT NULL AS reciprocal
FROM links l LEFT JOIN links back ON back.source_id = l.target_id AND back.target_id = l.source_id
