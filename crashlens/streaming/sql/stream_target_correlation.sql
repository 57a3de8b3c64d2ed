SELECT feature, count(*) AS n_rows,
       nullif(corr(coalesce(code, 0), IF(accident_severity IN (0, 1), 0, 1)), 'NaN') AS correlation
FROM accidents
UNPIVOT INCLUDE NULLS (code FOR feature IN (
    number_of_vehicles, number_of_casualties, first_road_class, speed_limit, junction_detail,
    light_conditions, urban_or_rural_area, did_police_officer_attend_scene_of_accident))
WHERE accident_severity IN (0, 1, 2, 3)
GROUP BY feature
