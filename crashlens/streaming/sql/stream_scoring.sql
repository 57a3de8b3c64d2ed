-- uses: scored_vectors
SELECT accident_index, vehicle_reference, casualty_reference, received_at, p_nonfatal, prediction
FROM scored_vectors
