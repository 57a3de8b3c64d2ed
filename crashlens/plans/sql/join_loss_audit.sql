WITH links AS (
    SELECT DISTINCT accident_index, vehicle_reference
    FROM vehicles JOIN casualties USING (accident_index, vehicle_reference)
), children AS (
    SELECT 'vehicles' AS table_name, 'no_casualty' AS unlinked, accident_index, vehicle_reference
    FROM vehicles
    UNION ALL
    SELECT 'casualties', 'no_vehicle', accident_index, vehicle_reference FROM casualties
), judged AS (
    SELECT 'accidents' AS table_name, CASE
        WHEN accident_index IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM vehicles v WHERE v.accident_index = a.accident_index) THEN 'no_vehicle'
        WHEN NOT EXISTS (FROM links l WHERE l.accident_index = a.accident_index) THEN 'no_casualty'
        ELSE 'joined' END AS fate
    FROM accidents a
    UNION ALL
    SELECT table_name, CASE
        WHEN accident_index IS NULL OR vehicle_reference IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM accidents a WHERE a.accident_index = c.accident_index) THEN 'no_accident'
        WHEN NOT EXISTS (FROM links l WHERE l.accident_index = c.accident_index
                                        AND l.vehicle_reference = c.vehicle_reference) THEN unlinked
        ELSE 'joined' END
    FROM children c
), fates AS (
    SELECT 'accidents' AS table_name, unnest(['null_key', 'no_vehicle', 'no_casualty', 'joined']) AS fate
    UNION ALL SELECT 'vehicles', unnest(['null_key', 'no_accident', 'no_casualty', 'joined'])
    UNION ALL SELECT 'casualties', unnest(['null_key', 'no_accident', 'no_vehicle', 'joined'])
)
SELECT table_name, fate, count(judged.fate) AS n_rows
FROM fates LEFT JOIN judged USING (table_name, fate)
GROUP BY table_name, fate
