SELECT * FROM (
    SELECT accident_index, number_of_vehicles,
           (SELECT count(DISTINCT vehicle_reference) FROM vehicles v
            WHERE v.accident_index = a.accident_index) AS vehicles_found,
           number_of_casualties,
           (SELECT count(DISTINCT casualty_reference) FROM casualties c
            WHERE c.accident_index = a.accident_index) AS casualties_found
    FROM accidents a
    WHERE accident_index IS NOT NULL
)
WHERE number_of_vehicles IS DISTINCT FROM vehicles_found
   OR number_of_casualties IS DISTINCT FROM casualties_found
