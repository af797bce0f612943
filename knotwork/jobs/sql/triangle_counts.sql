WITH adjacency (id, neighbor_id) AS (
    SELECT *
    FROM (SELECT source_id a, target_id b FROM edges UNION SELECT target_id, source_id FROM edges)
    WHERE a <> b AND a IN (SELECT id FROM nodes) AND b IN (SELECT id FROM nodes)
),
links AS (SELECT id AS low, neighbor_id AS high FROM adjacency WHERE id < neighbor_id),
wedges AS MATERIALIZED (
    SELECT x.low, x.high AS middle, y.high FROM links x JOIN links y ON y.low = x.high
),
corners AS (SELECT unnest([low, middle, high]) AS id FROM wedges JOIN links USING (low, high)),
counted AS (
    SELECT id,
           (SELECT count(*) FROM adjacency a WHERE a.id = n.id) AS degree,
           (SELECT count(*) FROM corners c WHERE c.id = n.id) AS triangles
    FROM (SELECT DISTINCT id FROM nodes) n
)
SELECT *, if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering FROM counted
