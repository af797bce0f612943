WITH delivered AS (
    SELECT *, 'entity' AS node_type FROM export_entities
    UNION ALL BY NAME SELECT *, 'officer' AS node_type FROM export_officers
    UNION ALL BY NAME SELECT *, 'intermediary' AS node_type FROM export_intermediaries
    UNION ALL BY NAME SELECT * REPLACE (address AS name), 'address' AS node_type
    FROM export_addresses
)
SELECT node_id AS id, nullif(name, '') AS display_name, node_type,
       nullif(country_codes, '') AS country_codes, nullif(sourceid, '') AS dataset,
       nullif(jurisdiction, '') AS jurisdiction, nullif(status, '') AS status,
       CASE WHEN regexp_full_match(incorporation_date, '\d\d-[A-Za-z]{3}-\d{4}')
            THEN try_strptime(incorporation_date, '%d-%b-%Y')::DATE END AS incorporation_date,
       CASE WHEN regexp_full_match(struck_off_date, '\d\d-[A-Za-z]{3}-\d{4}')
            THEN try_strptime(struck_off_date, '%d-%b-%Y')::DATE END AS struck_off_date
FROM delivered
