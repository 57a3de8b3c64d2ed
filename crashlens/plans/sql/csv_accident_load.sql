-- uses: judged_lines
SELECT line_id,
       fields[1] AS accident_index,
       try_cast(fields[2] AS DOUBLE) AS longitude,
       try_cast(fields[3] AS DOUBLE) AS latitude,
       try_cast(fields[4] AS INT) AS police_force,
       try_cast(fields[5] AS INT) AS accident_severity,
       try_cast(fields[6] AS INT) AS number_of_vehicles,
       try_cast(fields[7] AS INT) AS number_of_casualties,
       fields[8] AS accident_date,
       try_cast(fields[9] AS INT) AS day_of_week,
       fields[10] AS accident_time,
       try_cast(fields[11] AS INT) AS local_authority_district,
       fields[12] AS local_authority_highway,
       try_cast(fields[13] AS INT) AS first_road_class,
       try_cast(fields[14] AS INT) AS first_road_number,
       try_cast(fields[15] AS INT) AS road_type,
       try_cast(fields[16] AS INT) AS speed_limit,
       try_cast(fields[17] AS INT) AS junction_detail,
       try_cast(fields[18] AS INT) AS junction_control,
       try_cast(fields[19] AS INT) AS second_road_class,
       try_cast(fields[20] AS INT) AS second_road_number,
       try_cast(fields[21] AS INT) AS pedestrian_crossing_control,
       try_cast(fields[22] AS INT) AS pedestrian_crossing_facilities,
       try_cast(fields[23] AS INT) AS light_conditions,
       try_cast(fields[24] AS INT) AS weather_conditions,
       try_cast(fields[25] AS INT) AS road_surface_conditions,
       try_cast(fields[26] AS INT) AS special_conditions_at_site,
       try_cast(fields[27] AS INT) AS carriageway_hazards,
       try_cast(fields[28] AS INT) AS urban_or_rural_area,
       try_cast(fields[29] AS INT) AS did_police_officer_attend_scene_of_accident,
       fields[30] AS lsoa_of_accident_location
FROM judged_lines
WHERE file_kind = 'accidents' AND reason IS NULL
