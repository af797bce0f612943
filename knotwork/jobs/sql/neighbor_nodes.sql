WITH records AS (
    SELECT DISTINCT ON (id) id, node_type, display_name,
           * EXCLUDE (id, node_type, display_name)
             REPLACE (if(isnan(share_capital), NULL, share_capital) AS share_capital)
    FROM nodes
    ORDER BY ALL
)
SELECT DISTINCT source_id AS seed_id, records.*
FROM edges JOIN records ON records.id = target_id
WHERE source_id IN (SELECT id FROM nodes WHERE node_type = 'intermediary')
