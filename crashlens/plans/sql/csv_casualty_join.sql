-- uses: judged_lines, csv_accident_load
WITH new_vehicles AS (
    SELECT fields[1] AS accident_index, try_cast(fields[2] AS BIGINT) AS vehicle_reference,
           try_cast(fields[7] AS INT) AS junction_location,
           try_cast(fields[8] AS INT) AS skidding_and_overturning,
           try_cast(fields[11] AS INT) AS hit_object_off_carriageway
    FROM judged_lines WHERE file_kind = 'vehicles' AND reason IS NULL
), new_casualties AS (
    SELECT fields[1] AS accident_index, try_cast(fields[2] AS BIGINT) AS vehicle_reference,
           try_cast(fields[3] AS BIGINT) AS casualty_reference
    FROM judged_lines WHERE file_kind = 'casualties' AND reason IS NULL
)
SELECT accident_index, vehicle_reference, casualty_reference, accident_severity,
       number_of_vehicles, number_of_casualties, first_road_class, speed_limit, junction_detail,
       light_conditions, urban_or_rural_area, did_police_officer_attend_scene_of_accident,
       junction_location, skidding_and_overturning, hit_object_off_carriageway
FROM csv_accident_load
JOIN new_vehicles USING (accident_index)
JOIN new_casualties USING (accident_index, vehicle_reference)
