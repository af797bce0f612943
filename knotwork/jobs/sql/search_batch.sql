SELECT term_id, term,
       (SELECT count(*) FROM nodes WHERE display_name = term) AS exact_matches,
       (SELECT count(*) FROM nodes
        WHERE lower(display_name) LIKE '%' || lower(term) || '%') AS fuzzy_matches
FROM watchlist
