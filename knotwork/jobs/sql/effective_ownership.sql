WITH RECURSIVE kept AS (
    SELECT source_id, target_id, arg_max(share_pct, id) AS pct
    FROM edges
    WHERE edge_type = 'shareholder_of' AND source_id <> target_id
      AND share_pct > 0 AND share_pct <= 100 AND NOT isnan(share_pct)
    GROUP BY ALL
),
chains (owner_id, entity_id, stake, layers) AS (
    SELECT source_id, target_id, pct, 1
    FROM kept WHERE source_id NOT IN (SELECT target_id FROM kept)
    UNION ALL
    SELECT owner_id, target_id, stake * pct / 100, layers + 1
    FROM chains JOIN kept ON source_id = entity_id
    WHERE layers < 10
)
SELECT owner_id, entity_id, coalesce(sum(stake) FILTER (layers = 1), 0) AS direct_pct,
       sum(stake) AS effective_pct
FROM chains
GROUP BY ALL
