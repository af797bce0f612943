WITH gone AS (
    SELECT id FROM nodes EXCEPT SELECT id FROM nodes WHERE dataset IS DISTINCT FROM 'Heron Folios'
)
SELECT 'nodes' AS table_name, id, 'dataset' AS reason FROM gone
UNION ALL
SELECT 'edges', id, if(dataset = 'Heron Folios', 'dataset', 'lost_end')
FROM edges
WHERE dataset = 'Heron Folios' OR source_id IN (FROM gone) OR target_id IN (FROM gone)
