-- uses: full_model_table, feature_slots
SELECT a.feature AS feature_a, b.feature AS feature_b,
       nullif(corr(features[a.slot], features[b.slot]), 'NaN') AS correlation
FROM feature_slots a
JOIN feature_slots b ON a.slot < b.slot
LEFT JOIN full_model_table ON true
GROUP BY a.feature, b.feature
