SELECT s.node_type AS source_type, e.edge_type, t.node_type AS target_type, count(*) AS match_count,
       count(DISTINCT s.id) AS source_count, count(DISTINCT t.id) AS target_count
FROM edges e
JOIN nodes s ON s.id = e.source_id
JOIN nodes t ON t.id = e.target_id
GROUP BY ALL
