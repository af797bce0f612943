WITH split AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_formed,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields,
           [if(regexp_full_match(f, '-?[0-9]+'), TRY_CAST(f AS BIGINT), NULL) FOR f IN fields]
               AS numbers
    FROM csv_lines
)
SELECT row_number() OVER (ORDER BY batch_id, line_no) AS id, numbers[1] AS source_id,
       numbers[2] AS target_id, nullif(fields[3], '') AS edge_type, batch_id, line_no
FROM split
WHERE file_name = 'relationships.csv' AND line_no <> 1 AND well_formed
  AND numbers[1] IS NOT NULL AND numbers[2] IS NOT NULL
