-- uses: labelled_rows
SELECT accident_index, vehicle_reference, casualty_reference, label,
       * EXCLUDE (accident_index, vehicle_reference, casualty_reference, label, accident_date,
                  accident_time, local_authority_highway, lsoa_of_accident_location, received_at)
FROM labelled_rows
WHERE label = 0
   OR ('0x' || md5(concat_ws('|', 'sample:0', accident_index, vehicle_reference,
                             casualty_reference))[:8])::BIGINT / 4294967296 < 0.02
