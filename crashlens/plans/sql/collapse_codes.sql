SELECT accident_index, vehicle_reference,
       IF(junction_detail BETWEEN 1 AND 9, 1, junction_detail) AS junction_detail,
       IF(junction_location BETWEEN 1 AND 8, 1, junction_location) AS junction_location,
       IF(skidding_and_overturning BETWEEN 1 AND 5, 1, skidding_and_overturning) AS skidding_and_overturning,
       IF(hit_object_off_carriageway = -1 OR hit_object_off_carriageway BETWEEN 1 AND 11, 1,
          hit_object_off_carriageway) AS hit_object_off_carriageway
FROM accidents JOIN vehicles USING (accident_index)
