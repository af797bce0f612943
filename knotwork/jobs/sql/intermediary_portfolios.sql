WITH clients AS (
    SELECT source_id AS intermediary_id, nodes.*
    FROM edges JOIN nodes ON nodes.id = target_id
    WHERE edge_type = 'intermediary_of' AND source_id IS NOT NULL
),
favorites AS (
    SELECT intermediary_id, jurisdiction AS top_jurisdiction
    FROM clients
    WHERE jurisdiction IS NOT NULL
    GROUP BY intermediary_id, jurisdiction
    QUALIFY row_number() OVER (
        PARTITION BY intermediary_id ORDER BY count(DISTINCT id) DESC, jurisdiction
    ) = 1
)
SELECT intermediary_id, count(DISTINCT id) AS client_count,
       count(DISTINCT id) FILTER (struck_off_date IS NOT NULL) AS struck_off_count,
       count(DISTINCT jurisdiction) AS jurisdiction_count, top_jurisdiction,
       min(incorporation_date) AS first_incorporation, max(incorporation_date) AS last_incorporation
FROM clients LEFT JOIN favorites USING (intermediary_id)
GROUP BY ALL
