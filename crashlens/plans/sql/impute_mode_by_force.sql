WITH reports AS (
    SELECT accident_index, police_force,
           [number_of_vehicles, number_of_casualties, first_road_class, speed_limit, junction_detail,
            light_conditions, urban_or_rural_area, did_police_officer_attend_scene_of_accident] AS raw
    FROM accidents
), known AS (
    FROM (SELECT police_force, unnest(raw) AS code, generate_subscripts(raw, 1) AS slot FROM reports)
    WHERE code != -1
), by_force AS (
    SELECT police_force AS force, map(list(slot), list(code)) AS force_modes
    FROM (SELECT police_force, slot, code FROM known GROUP BY police_force, slot, code
          QUALIFY row_number() OVER (PARTITION BY police_force, slot ORDER BY count(*) DESC, code) = 1)
    GROUP BY police_force
), overall AS (
    SELECT map(list(slot), list(code)) AS table_modes
    FROM (SELECT slot, code FROM known GROUP BY slot, code
          QUALIFY row_number() OVER (PARTITION BY slot ORDER BY count(*) DESC, code) = 1)
), imputed AS (
    SELECT *, list_transform(raw, lambda x, i: IF(x = -1, coalesce(force_modes[i], table_modes[i], -1), x))
                  AS filled
    FROM reports LEFT JOIN by_force ON police_force IS NOT DISTINCT FROM force, overall
)
SELECT accident_index, police_force,
       filled[1] AS number_of_vehicles,
       filled[2] AS number_of_casualties,
       filled[3] AS first_road_class,
       filled[4] AS speed_limit,
       filled[5] AS junction_detail,
       filled[6] AS light_conditions,
       filled[7] AS urban_or_rural_area,
       filled[8] AS did_police_officer_attend_scene_of_accident,
       len(list_filter(raw, lambda x, i: x != filled[i]))::INT AS n_imputed
FROM imputed
