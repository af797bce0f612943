WITH RECURSIVE holdings AS (
    SELECT DISTINCT source_id AS holder, target_id AS held
    FROM edges
    WHERE edge_type = 'shareholder_of' AND source_id <> target_id
),
reaches (holder, held) AS (
    FROM holdings
    UNION
    SELECT r.holder, h.held FROM reaches r JOIN holdings h ON h.holder = r.held
),
members AS (
    SELECT holder AS id, min(held) AS ring_id, count(*) AS ring_size
    FROM (FROM reaches INTERSECT SELECT held, holder FROM reaches)
    GROUP BY holder
),
outsiders AS (
    SELECT ring_id, holder FROM holdings JOIN members ON id = held
    EXCEPT
    SELECT ring_id, id FROM members
)
SELECT *, (SELECT count(*) FROM outsiders o WHERE o.ring_id = members.ring_id) AS outside_holders
FROM members
