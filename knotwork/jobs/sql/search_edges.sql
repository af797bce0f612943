SELECT * REPLACE (if(isnan(share_pct), NULL, share_pct) AS share_pct)
FROM edges
WHERE link ILIKE '%director%' AND start_date::VARCHAR LIKE '%2010-%'
