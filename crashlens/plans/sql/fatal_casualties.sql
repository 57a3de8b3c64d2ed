-- uses: labelled_rows
SELECT accident_index, vehicle_reference, casualty_reference, label, accident_date, police_force,
       speed_limit, vehicle_type, casualty_class, age_of_casualty
FROM labelled_rows
WHERE label = 0
