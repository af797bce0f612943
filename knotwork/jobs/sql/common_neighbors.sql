WITH adjacency (id, neighbor_id) AS (
    SELECT *
    FROM (SELECT source_id a, target_id b FROM edges UNION SELECT target_id, source_id FROM edges)
    WHERE a <> b AND a IN (SELECT id FROM nodes) AND b IN (SELECT id FROM nodes)
),
counted AS (
    SELECT pair_id,
           (SELECT count(*) FROM adjacency WHERE id = from_id) AS from_degree,
           (SELECT count(*) FROM adjacency WHERE id = to_id) AS to_degree,
           count(b.id) AS common_count
    FROM node_pairs
    LEFT JOIN adjacency a ON a.id = from_id
    LEFT JOIN adjacency b ON b.id = to_id AND b.neighbor_id = a.neighbor_id
    GROUP BY pair_id, from_id, to_id
)
SELECT *, common_count / greatest(from_degree + to_degree - common_count, 1) AS jaccard FROM counted
