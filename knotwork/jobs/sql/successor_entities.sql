WITH posts AS (
    SELECT DISTINCT source_id AS officer_id, lives.*
    FROM edges JOIN (
        SELECT id, min(incorporation_date) AS opened_on, max(struck_off_date) AS closed_on
        FROM nodes WHERE node_type = 'entity' GROUP BY id
    ) lives ON lives.id = target_id
    WHERE edge_type = 'officer_of'
)
SELECT a.id AS entity_id, b.id AS successor_id, a.closed_on,
       (b.opened_on - a.closed_on)::INTEGER AS gap_days, count(*) AS shared_officers
FROM posts a JOIN posts b USING (officer_id)
WHERE a.id <> b.id AND b.opened_on - a.closed_on BETWEEN 0 AND 365
GROUP BY ALL
HAVING count(*) >= 2
