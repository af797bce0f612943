WITH posts AS (
    SELECT DISTINCT source_id AS officer_id, target_id AS entity_id
    FROM edges
    WHERE edge_type = 'officer_of' AND source_id IS NOT NULL AND target_id IS NOT NULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY officer_id) AS portfolio FROM posts)
SELECT a.officer_id AS officer_a, b.officer_id AS officer_b, count(*) AS shared_entities,
       count(*) / (a.portfolio + b.portfolio - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.entity_id = b.entity_id AND a.officer_id < b.officer_id
GROUP BY a.officer_id, b.officer_id, a.portfolio, b.portfolio
