SELECT 'accidents' AS table_name, row_number() OVER () AS position, column_name AS feature, column_type
FROM (DESCRIBE SELECT * EXCLUDE (received_at) FROM accidents)
UNION ALL
SELECT 'vehicles', row_number() OVER (), column_name, column_type
FROM (DESCRIBE SELECT * EXCLUDE (received_at) FROM vehicles)
UNION ALL
SELECT 'casualties', row_number() OVER (), column_name, column_type
FROM (DESCRIBE SELECT * EXCLUDE (received_at) FROM casualties)
