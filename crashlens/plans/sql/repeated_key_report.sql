WITH versions AS (
    SELECT 'accidents' AS table_name, accident_index, 0::BIGINT AS reference, t::VARCHAR AS content
    FROM (SELECT * EXCLUDE (received_at) FROM accidents) t
    UNION ALL
    SELECT 'vehicles', accident_index, vehicle_reference, t::VARCHAR
    FROM (SELECT * EXCLUDE (received_at) FROM vehicles) t
    UNION ALL
    SELECT 'casualties', accident_index, casualty_reference, t::VARCHAR
    FROM (SELECT * EXCLUDE (received_at) FROM casualties) t
)
SELECT table_name, accident_index, reference, count(*) AS n_rows, count(DISTINCT content) AS n_versions
FROM versions
WHERE accident_index IS NOT NULL AND reference IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
