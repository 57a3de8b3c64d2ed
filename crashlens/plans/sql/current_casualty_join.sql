WITH a AS (
    SELECT * FROM accidents
    QUALIFY row_number() OVER (
        PARTITION BY accident_index
        ORDER BY received_at DESC, accident_severity, speed_limit, light_conditions,
                 number_of_vehicles, number_of_casualties, first_road_class, junction_detail,
                 urban_or_rural_area, did_police_officer_attend_scene_of_accident) = 1
), v AS (
    SELECT * FROM vehicles
    QUALIFY row_number() OVER (
        PARTITION BY accident_index, vehicle_reference
        ORDER BY received_at DESC, junction_location, skidding_and_overturning,
                 hit_object_off_carriageway) = 1
), c AS (
    SELECT * FROM casualties
    QUALIFY casualty_reference IS NULL OR row_number() OVER (
        PARTITION BY accident_index, casualty_reference
        ORDER BY received_at DESC, vehicle_reference) = 1
)
SELECT accident_index, vehicle_reference, casualty_reference, accident_severity,
       number_of_vehicles, number_of_casualties, first_road_class, speed_limit, junction_detail,
       light_conditions, urban_or_rural_area, did_police_officer_attend_scene_of_accident,
       junction_location, skidding_and_overturning, hit_object_off_carriageway,
       a.received_at AS accident_received_at, v.received_at AS vehicle_received_at,
       c.received_at AS casualty_received_at
FROM a JOIN v USING (accident_index) JOIN c USING (accident_index, vehicle_reference)
