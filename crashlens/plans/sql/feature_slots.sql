-- The features in vector order, counted from 1, each with the codes that are collapsed to 1.
SELECT * FROM (VALUES
    (1, 'number_of_vehicles', []),
    (2, 'number_of_casualties', []),
    (3, 'first_road_class', []),
    (4, 'speed_limit', []),
    (5, 'junction_detail', range(1, 10)),
    (6, 'light_conditions', []),
    (7, 'urban_or_rural_area', []),
    (8, 'did_police_officer_attend_scene_of_accident', []),
    (9, 'junction_location', range(1, 9)),
    (10, 'skidding_and_overturning', range(1, 6)),
    (11, 'hit_object_off_carriageway', [-1] || range(1, 12))
) slots(slot, feature, presence_codes)
