-- uses: naive_bayes_model, feature_slots
SELECT list(log_weight ORDER BY slot) FILTER (label = 0) AS weights_0,
       list(log_weight ORDER BY slot) FILTER (label = 1) AS weights_1
FROM naive_bayes_model JOIN feature_slots USING (feature)
