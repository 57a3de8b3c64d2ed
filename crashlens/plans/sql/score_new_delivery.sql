-- uses: csv_casualty_join, cleaning_rules, population_weights
WITH cleaned AS (
    SELECT accident_index, vehicle_reference, casualty_reference, accident_severity,
       [number_of_vehicles, number_of_casualties, first_road_class, speed_limit, junction_detail,
        light_conditions, urban_or_rural_area, did_police_officer_attend_scene_of_accident,
        junction_location, skidding_and_overturning, hit_object_off_carriageway] AS raw,
       raw.list_transform(lambda x, i: IF(x >= 0, x, fills[i]))
          .list_transform(lambda x, i: IF(x IN presence_codes[i], 1, x))::DOUBLE[] AS features,
       list_dot_product(features, weights_0) AS score_0, list_dot_product(features, weights_1) AS score_1
    FROM csv_casualty_join, cleaning_rules, population_weights
)
SELECT accident_index, vehicle_reference, casualty_reference, accident_severity, features,
       1 / (1 + exp(score_0 - score_1)) AS p_nonfatal, (score_1 > score_0)::INT AS prediction
FROM cleaned
