WITH periods AS (
    SELECT id, source_id AS officer_id, target_id AS entity_id, start_date, end_date
    FROM edges
    WHERE edge_type = 'officer_of' AND source_id IS NOT NULL AND target_id IS NOT NULL
      AND start_date <= coalesce(end_date, start_date)
),
openings AS (
    SELECT DISTINCT officer_id, entity_id, start_date AS tenure_start
    FROM periods p
    WHERE NOT EXISTS (
        FROM periods q
        WHERE q.officer_id = p.officer_id AND q.entity_id = p.entity_id
          AND q.start_date < p.start_date AND (q.end_date IS NULL OR q.end_date >= p.start_date - 1)
    )
)
SELECT p.officer_id, p.entity_id, tenure_start,
       CASE WHEN count(end_date) = count(*) THEN max(end_date) END AS tenure_end,
       count(*) AS edge_count
FROM periods p
ASOF JOIN openings o
  ON o.officer_id = p.officer_id AND o.entity_id = p.entity_id AND start_date >= tenure_start
GROUP BY ALL
