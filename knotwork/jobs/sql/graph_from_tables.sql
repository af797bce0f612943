WITH keyed AS (
    SELECT 'region' AS kind, r_regionkey::BIGINT AS row_key, r_name AS name FROM region
    UNION ALL SELECT 'nation', n_nationkey, n_name FROM nation
    UNION ALL SELECT 'customer', c_custkey, c_name FROM customer
    UNION ALL SELECT 'supplier', s_suppkey, s_name FROM supplier
    UNION ALL SELECT 'part', p_partkey, p_name FROM part
    UNION ALL SELECT 'order', o_orderkey, NULL FROM orders
),
numbered AS (SELECT *, row_number() OVER (ORDER BY kind, row_key) AS id FROM keyed),
foreign_keys (edge_type, source_type, source_key, target_type, target_key) AS (
    SELECT 'part_of', 'nation', n_nationkey, 'region', n_regionkey FROM nation
    UNION ALL SELECT 'located_in', 'customer', c_custkey, 'nation', c_nationkey FROM customer
    UNION ALL SELECT 'located_in', 'supplier', s_suppkey, 'nation', s_nationkey FROM supplier
    UNION ALL SELECT 'placed', 'customer', o_custkey, 'order', o_orderkey FROM orders
    UNION ALL SELECT 'contains', 'order', l_orderkey, 'part', l_partkey FROM lineitem
)
SELECT row_number() OVER (ORDER BY s.id, t.id, edge_type) AS edge_id, edge_type,
       s.id AS source_id, source_type, source_key, t.id AS target_id, target_type, target_key,
       t.name AS target_name
FROM foreign_keys
JOIN numbered s ON s.kind = source_type AND s.row_key = source_key
JOIN numbered t ON t.kind = target_type AND t.row_key = target_key
