WITH numbered AS (
    SELECT id, node_type, display_name,
           row_number() OVER (ORDER BY id, node_type, display_name) - 1 AS n
    FROM nodes
    WHERE contains(lower(display_name), 'holding')
)
SELECT n // 25 + 1 AS page_no, (n % 25 + 1)::INTEGER AS page_position,
       (count(*) OVER (PARTITION BY n // 25))::INTEGER AS page_count, id, node_type, display_name
FROM numbered
