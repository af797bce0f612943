SELECT column_name, wanted, id, display_name, incorporation_date,
       if(isnan(share_capital), NULL, share_capital) AS share_capital
FROM (
    SELECT 'share_capital' AS column_name, '50000' AS wanted, *
    FROM nodes WHERE share_capital = 50000
    UNION ALL
    SELECT 'share_capital', '01000.00', * FROM nodes WHERE share_capital = 1000
    UNION ALL
    SELECT 'incorporation_date', '2000-01-01', * FROM nodes WHERE incorporation_date = '2000-01-01'
)
