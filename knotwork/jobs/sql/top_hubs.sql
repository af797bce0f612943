WITH adjacency (id, neighbor_id) AS (
    SELECT *
    FROM (SELECT source_id a, target_id b FROM edges UNION SELECT target_id, source_id FROM edges)
    WHERE a <> b AND a IN (SELECT id FROM nodes) AND b IN (SELECT id FROM nodes)
),
labels AS (
    SELECT DISTINCT ON (id) id, node_type, display_name FROM nodes ORDER BY ALL
),
counts AS (SELECT id, count(*) AS neighbor_count FROM adjacency GROUP BY id)
SELECT node_type,
       (row_number() OVER (PARTITION BY node_type ORDER BY neighbor_count DESC, id))::INTEGER
           AS hub_rank,
       id, display_name, neighbor_count
FROM labels JOIN counts USING (id)
QUALIFY hub_rank <= 25
