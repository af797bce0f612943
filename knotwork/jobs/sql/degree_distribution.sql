WITH steps AS (
    SELECT source_id AS seed_id, 'out' AS side, target_id AS neighbor_id, * RENAME (id AS edge_id)
    FROM edges
    UNION ALL
    SELECT target_id, 'in', source_id, * FROM edges
),
typed AS (SELECT id, min(node_type) AS node_type FROM nodes GROUP BY id),
degrees AS (
    SELECT id, node_type, count(edge_id) AS degree
    FROM typed LEFT JOIN steps ON seed_id = id
    GROUP BY ALL
)
SELECT node_type, degree, count(*) AS node_count FROM degrees GROUP BY ALL
