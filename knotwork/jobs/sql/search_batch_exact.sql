SELECT term_id, term, list_name, id, node_type, dataset
FROM watchlist LEFT JOIN nodes ON display_name = term
