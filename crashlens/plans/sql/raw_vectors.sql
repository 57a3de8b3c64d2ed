-- uses: joined_rows
-- Every joined row with its uncleaned features as a list; label is null for other severities.
SELECT accident_index, vehicle_reference, casualty_reference, police_force, accident_date, received_at,
       CASE WHEN accident_severity IN (0, 1) THEN 0 WHEN accident_severity IN (2, 3) THEN 1 END AS label,
       concat_ws('|', accident_index, vehicle_reference, casualty_reference) AS row_key,
       [number_of_vehicles, number_of_casualties, first_road_class, speed_limit, junction_detail,
        light_conditions, urban_or_rural_area, did_police_officer_attend_scene_of_accident,
        junction_location, skidding_and_overturning, hit_object_off_carriageway] AS raw
FROM joined_rows
