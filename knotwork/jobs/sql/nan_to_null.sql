SELECT * REPLACE (if(isnan(share_pct), NULL, share_pct) AS share_pct) FROM edges
