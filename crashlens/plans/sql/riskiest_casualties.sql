-- uses: scored_vectors
SELECT (row_number() OVER (ORDER BY p_nonfatal, accident_index, vehicle_reference,
                                    casualty_reference NULLS FIRST, label, features))::INT AS place,
       accident_index, vehicle_reference, casualty_reference, label, features, p_nonfatal, prediction
FROM scored_vectors
WHERE label IS NOT NULL AND split = 'test'
QUALIFY place <= 10
