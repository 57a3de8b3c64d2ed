SELECT accident_index, received_at, accident_severity, speed_limit, light_conditions,
       count(*) OVER (PARTITION BY accident_index) AS n_reports
FROM accidents
WHERE accident_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY accident_index
                           ORDER BY received_at DESC, accident_severity NULLS LAST,
                                    speed_limit NULLS LAST, light_conditions NULLS LAST) = 1
