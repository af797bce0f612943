SELECT node_ref, id, id IS NOT NULL AS valid, count(DISTINCT request_id) AS request_count
FROM (
    SELECT *, CASE WHEN regexp_full_match(node_ref, '[0-9]+') THEN try(node_ref::BIGINT) END AS id
    FROM node_requests
)
GROUP BY ALL
