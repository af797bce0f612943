SELECT * REPLACE (if(isnan(share_capital), NULL, share_capital) AS share_capital)
FROM nodes
WHERE display_name ILIKE '%trading%' AND status ILIKE '%live%' AND company_type ILIKE '%company%'
