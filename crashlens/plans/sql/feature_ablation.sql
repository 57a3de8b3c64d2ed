-- uses: full_model_table, naive_bayes_model, feature_slots
WITH weights AS (
    SELECT left_out, label, slot, feature != left_out AS used,
           IF(used, ln((feature_sum + 1) / sum(IF(used, feature_sum + 1, 0))
                                               OVER (PARTITION BY left_out, label)), 0) AS weight
    FROM naive_bayes_model JOIN feature_slots USING (feature),
         (SELECT feature AS left_out FROM feature_slots UNION ALL SELECT 'none')
), models AS (
    SELECT left_out, list(weight ORDER BY slot) FILTER (label = 0) AS weights_0,
           list(weight ORDER BY slot) FILTER (label = 1) AS weights_1
    FROM weights GROUP BY left_out
), predicted AS (
    SELECT left_out, label,
           (list_dot_product(features, weights_1) > list_dot_product(features, weights_0))::INT AS prediction
    FROM models LEFT JOIN full_model_table ON split = 'test'
)
SELECT left_out,
       count(*) FILTER (label = 0 AND prediction = 0) AS n00,
       count(*) FILTER (label = 0 AND prediction = 1) AS n01,
       count(*) FILTER (label = 1 AND prediction = 0) AS n10,
       count(*) FILTER (label = 1 AND prediction = 1) AS n11,
       (n00 / nullif(n00 + n01, 0) + n11 / nullif(n10 + n11, 0)) / 2 AS balanced_accuracy
FROM predicted
GROUP BY left_out
