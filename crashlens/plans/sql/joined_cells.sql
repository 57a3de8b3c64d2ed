-- uses: joined_rows
-- Every value of every int column of the joined rows.
SELECT severity, feature, code
FROM (SELECT accident_severity AS severity,
             * EXCLUDE (accident_index, vehicle_reference, casualty_reference, longitude, latitude,
                        accident_date, accident_time, local_authority_highway,
                        lsoa_of_accident_location, received_at)
      FROM joined_rows)
UNPIVOT INCLUDE NULLS (code FOR feature IN (COLUMNS(* EXCLUDE (severity))))
