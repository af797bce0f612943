WITH layouts (file_name, expected) AS (
    VALUES ('nodes-entities.csv', 17), ('nodes-officers.csv', 7), ('nodes-intermediaries.csv', 7),
           ('nodes-addresses.csv', 8), ('relationships.csv', 10)
),
split AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_formed,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields,
           [if(regexp_full_match(f, '-?[0-9]+'), TRY_CAST(f AS BIGINT), NULL) FOR f IN fields]
               AS numbers
    FROM csv_lines
),
classed AS (
    SELECT batch_id, file_name,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN line_text = '' THEN 'empty'
                WHEN NOT well_formed THEN 'malformed'
                WHEN numbers[1] IS NULL THEN 'bad_id'
                WHEN numbers[2] IS NULL AND file_name = 'relationships.csv' THEN 'bad_id'
                WHEN len(fields) <> expected THEN 'ragged'
                ELSE 'clean' END AS kind
    FROM split JOIN layouts USING (file_name)
)
SELECT batch_id, file_name,
       count(*) FILTER (kind <> 'header') AS data_lines,
       count(*) FILTER (kind = 'empty') AS empty_lines,
       count(*) FILTER (kind = 'malformed') AS malformed_lines,
       count(*) FILTER (kind = 'bad_id') AS bad_id_lines,
       count(*) FILTER (kind = 'ragged') AS ragged_lines,
       count(*) FILTER (kind = 'clean') AS clean_lines
FROM classed
GROUP BY ALL
