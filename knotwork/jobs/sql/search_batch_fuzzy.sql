SELECT term_id,
       (row_number() OVER (by_term ORDER BY id, node_type, display_name))::INTEGER AS page_position,
       id, node_type, display_name, count(*) OVER by_term AS total_matches
FROM watchlist JOIN nodes ON lower(display_name) LIKE '%' || lower(term) || '%'
WINDOW by_term AS (PARTITION BY term_id)
QUALIFY page_position <= 25
