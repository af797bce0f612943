SELECT * REPLACE (if(isnan(share_capital), NULL, share_capital) AS share_capital)
FROM nodes
WHERE jurisdiction = 'XVM' AND status = 'struck off'
