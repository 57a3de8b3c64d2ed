-- uses: joined_rows
SELECT accident_index, vehicle_reference, casualty_reference, accident_severity,
       number_of_vehicles, number_of_casualties, first_road_class, speed_limit, junction_detail,
       light_conditions, urban_or_rural_area, did_police_officer_attend_scene_of_accident,
       junction_location, skidding_and_overturning, hit_object_off_carriageway
FROM joined_rows
