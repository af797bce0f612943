WITH asked AS (
    SELECT DISTINCT request_id,
           CASE WHEN regexp_full_match(node_ref, '[0-9]+') THEN try(node_ref::BIGINT) END AS id
    FROM node_requests
    WHERE endpoint = 'node'
),
records AS (
    SELECT DISTINCT ON (id) id, node_type, display_name,
           * EXCLUDE (id, node_type, display_name)
             REPLACE (if(isnan(share_capital), NULL, share_capital) AS share_capital)
    FROM nodes
    ORDER BY ALL
)
SELECT request_id, asked.id, records.id IS NOT NULL AS found, records.* EXCLUDE (id)
FROM asked LEFT JOIN records ON records.id = asked.id
