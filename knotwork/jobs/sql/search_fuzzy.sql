SELECT wanted, id, display_name, node_type
FROM nodes
JOIN (VALUES ('h_ld%LTD'), ('ÉQUIPE'), ('s.a.'), ('oil\gas')) AS patterns (wanted)
  ON lower(display_name) LIKE '%' || lower(wanted) || '%'
