SELECT id, node_type, display_name,
       * EXCLUDE (id, node_type, display_name)
         REPLACE (if(isnan(share_capital), NULL, share_capital) AS share_capital)
FROM nodes
WHERE display_name ILIKE '%holding%'
ORDER BY ALL
LIMIT 100
