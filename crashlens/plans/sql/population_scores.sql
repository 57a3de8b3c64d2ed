-- uses: scored_vectors
SELECT accident_index, vehicle_reference, casualty_reference, police_force, label, split,
       p_nonfatal, prediction
FROM scored_vectors
WHERE label IS NOT NULL
