WITH cells AS (
    SELECT 'nodes' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM nodes)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'edges', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM edges)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
frequencies AS (
    SELECT table_name, column_name, data_type,
           CASE WHEN data_type <> 'DOUBLE' OR cell NOT LIKE '%nan' THEN cell END AS filled,
           count(cells.table_name) AS n
    FROM cells RIGHT JOIN information_schema.columns USING (table_name, column_name)
    WHERE table_name IN ('nodes', 'edges')
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (filled IS NULL), 0)::BIGINT AS missing_count,
       count(filled) AS distinct_count,
       coalesce(max(n) FILTER (filled IS NOT NULL), 0) AS top_count,
       (max(length(filled)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_length
FROM frequencies
GROUP BY ALL
