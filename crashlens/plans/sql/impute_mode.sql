-- uses: column_modes
WITH rules AS (SELECT map(list(feature), list(mode_value)) AS modes FROM column_modes)
SELECT accident_index, vehicle_reference,
       IF(COLUMNS(v.* EXCLUDE (accident_index, vehicle_reference, received_at)) = -1,
          modes[alias(COLUMNS(v.* EXCLUDE (accident_index, vehicle_reference, received_at)))],
          COLUMNS(v.* EXCLUDE (accident_index, vehicle_reference, received_at)))
FROM vehicles v, rules
