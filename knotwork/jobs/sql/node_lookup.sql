WITH records AS (
    SELECT DISTINCT ON (id) id, node_type, display_name,
           * EXCLUDE (id, node_type, display_name)
             REPLACE (if(isnan(share_capital), NULL, share_capital) AS share_capital)
    FROM nodes
    ORDER BY ALL
)
SELECT *
FROM records
WHERE id IN (
    SELECT CASE WHEN regexp_full_match(node_ref, '[0-9]+') THEN try(node_ref::BIGINT) END
    FROM node_requests
)
