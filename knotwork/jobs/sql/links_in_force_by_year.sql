SELECT as_of, edge_type, count(*) AS edge_count, count(DISTINCT source_id) AS source_count,
       count(DISTINCT target_id) AS target_count
FROM (SELECT make_date(range, 12, 31) AS as_of FROM range(1980, 2025))
JOIN edges ON start_date <= as_of AND (end_date IS NULL OR end_date >= as_of)
GROUP BY ALL
