WITH RECURSIVE hits AS (
    SELECT DISTINCT term_id, id
    FROM (SELECT *, trim(regexp_replace(lower(term), '[\s\v]+', ' ', 'g'), ' ') AS k FROM watchlist)
    JOIN nodes ON k = trim(regexp_replace(lower(display_name), '[\s\v]+', ' ', 'g'), ' ')
    WHERE k <> ''
),
adjacency (id, neighbor_id) AS (
    SELECT *
    FROM (SELECT source_id a, target_id b FROM edges UNION SELECT target_id, source_id FROM edges)
    WHERE a <> b AND a IN (SELECT id FROM nodes) AND b IN (SELECT id FROM nodes)
),
nearest (id, hops, nearest_id) USING KEY (id) AS (
    SELECT DISTINCT id, 0, id FROM hits
    UNION ALL
    SELECT neighbor_id, min(n.hops) + 1, min(n.nearest_id)
    FROM nearest n JOIN adjacency a ON a.id = n.id
    ANTI JOIN recurring.nearest seen ON seen.id = neighbor_id
    GROUP BY neighbor_id
)
SELECT id, hops, nearest_id FROM (SELECT DISTINCT id FROM nodes) LEFT JOIN nearest USING (id)
