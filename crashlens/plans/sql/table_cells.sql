-- Every value of every int column of each table on its own.
SELECT 'accidents' AS table_name, feature, code
FROM (SELECT * EXCLUDE (accident_index, longitude, latitude, accident_date, accident_time,
                        local_authority_highway, lsoa_of_accident_location, received_at)
      FROM accidents)
UNPIVOT INCLUDE NULLS (code FOR feature IN (COLUMNS(*)))
UNION ALL
SELECT 'vehicles', feature, code
FROM (SELECT * EXCLUDE (accident_index, vehicle_reference, received_at) FROM vehicles)
UNPIVOT INCLUDE NULLS (code FOR feature IN (COLUMNS(*)))
UNION ALL
SELECT 'casualties', feature, code
FROM (SELECT * EXCLUDE (accident_index, vehicle_reference, casualty_reference, received_at)
      FROM casualties)
UNPIVOT INCLUDE NULLS (code FOR feature IN (COLUMNS(*)))
