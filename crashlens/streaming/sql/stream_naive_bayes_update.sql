-- uses: raw_vectors, feature_slots
WITH sums AS (
    SELECT label, feature, count(*) AS class_rows,
           sum(IF(code IN presence_codes, 1, code))::BIGINT AS feature_sum
    FROM (SELECT label, unnest(raw) AS code, generate_subscripts(raw, 1) AS slot
          FROM raw_vectors
          WHERE label IS NOT NULL AND len(list_filter(raw, lambda x: x >= 0)) = 11)
    JOIN feature_slots USING (slot)
    GROUP BY label, feature
)
SELECT *, ln((class_rows + 1) / (sum(class_rows) OVER (PARTITION BY feature) + 2)) AS log_prior,
       ln((feature_sum + 1) / (sum(feature_sum) OVER (PARTITION BY label) + 11)) AS log_weight
FROM sums
