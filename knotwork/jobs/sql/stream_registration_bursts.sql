SELECT target_id AS address_id, recorded_at::DATE - days_back::INTEGER AS window_start,
       count(DISTINCT source_id) AS source_count, count(*) AS edge_count
FROM (SELECT *, unnest(range(7)) AS days_back FROM edges WHERE edge_type = 'registered_address')
WHERE source_id IS NOT NULL AND target_id IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY ALL
HAVING source_count >= 10
