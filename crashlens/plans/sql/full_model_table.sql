-- uses: cleaned_vectors, calendar_days
SELECT accident_index, vehicle_reference, casualty_reference, police_force,
       year(happened_on)::INT AS accident_year, label, features, split
FROM cleaned_vectors LEFT JOIN calendar_days USING (accident_date)
WHERE label IS NOT NULL
