SELECT table_name, ordinal_position AS column_position, column_name, data_type AS column_type,
       true AS nullable
FROM information_schema.columns
WHERE table_name IN ('nodes', 'edges')
