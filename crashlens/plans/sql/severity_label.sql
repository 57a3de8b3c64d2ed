SELECT accident_index,
       CASE accident_severity WHEN 1 THEN 0 WHEN 2 THEN 1 WHEN 3 THEN 1 ELSE accident_severity END AS label,
       * EXCLUDE (accident_index, accident_severity, accident_date, accident_time,
                  local_authority_highway, lsoa_of_accident_location, received_at)
FROM accidents
