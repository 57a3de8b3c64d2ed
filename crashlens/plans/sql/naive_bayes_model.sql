-- uses: full_model_table, feature_slots
WITH sums AS (
    SELECT labels.label, feature, count(split) AS class_rows,
           coalesce(sum(features[slot]::BIGINT), 0)::BIGINT AS feature_sum
    FROM (SELECT unnest([0, 1]) AS label, slot, feature FROM feature_slots) labels
    LEFT JOIN (FROM full_model_table WHERE split = 'train') USING (label)
    GROUP BY labels.label, feature
)
SELECT *, ln((class_rows + 1) / (sum(class_rows) OVER (PARTITION BY feature) + 2)) AS log_prior,
       ln((feature_sum + 1) / (sum(feature_sum) OVER (PARTITION BY label) + 11)) AS log_weight
FROM sums
