WITH asked AS (
    SELECT DISTINCT request_id, requested_at, endpoint,
           CASE WHEN regexp_full_match(node_ref, '[0-9]+') THEN try(node_ref::BIGINT) END AS id
    FROM node_requests
)
SELECT requested_at::DATE AS request_day, endpoint,
       CASE WHEN asked.id IS NULL THEN 'bad_id'
            WHEN known.id IS NULL THEN 'not_found'
            ELSE 'found' END AS outcome,
       count(*) AS request_count, max(requested_at) AS last_requested_at
FROM asked LEFT JOIN (SELECT DISTINCT id FROM nodes) known ON known.id = asked.id
GROUP BY ALL
