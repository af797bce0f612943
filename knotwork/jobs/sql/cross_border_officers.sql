WITH posts AS (
    SELECT DISTINCT source_id AS officer_id, target_id AS entity_id
    FROM edges
    WHERE edge_type = 'officer_of' AND source_id IS NOT NULL AND target_id IS NOT NULL
),
homes AS (
    SELECT DISTINCT id AS officer_id, upper(trim(code, ' ')) AS country
    FROM (SELECT id, unnest(string_split(country_codes, ';')) AS code FROM nodes)
),
seats AS (SELECT DISTINCT id AS entity_id, jurisdiction FROM nodes)
SELECT country, jurisdiction, count(*) AS link_count, count(DISTINCT officer_id) AS officer_count,
       count(DISTINCT entity_id) AS entity_count
FROM posts JOIN homes USING (officer_id) JOIN seats USING (entity_id)
WHERE country <> '' AND jurisdiction IS NOT NULL
GROUP BY ALL
