WITH layouts (file_name, node_type, name_position) AS (
    VALUES ('nodes-entities.csv', 'entity', 2), ('nodes-officers.csv', 'officer', 2),
           ('nodes-intermediaries.csv', 'intermediary', 2), ('nodes-addresses.csv', 'address', 3)
),
split AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_formed,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields,
           [if(regexp_full_match(f, '-?[0-9]+'), TRY_CAST(f AS BIGINT), NULL) FOR f IN fields]
               AS numbers
    FROM csv_lines
)
SELECT batch_id, file_name, line_no, numbers[1] AS id,
       nullif(fields[name_position], '') AS display_name, node_type
FROM split JOIN layouts USING (file_name)
WHERE line_no <> 1 AND well_formed AND numbers[1] IS NOT NULL
