-- uses: full_model_table, feature_slots
WITH examples AS (
    SELECT *, ('0x' || md5('fold:123|' || accident_index)[:8])::BIGINT % 5 AS fold FROM full_model_table
), variants AS (
    FROM range(5) folds(variant)
), sums AS (
    SELECT variant, slots.label, slot, count(split) AS class_rows,
           coalesce(sum(features[slot]), 0) AS feature_sum
    FROM (SELECT variant, unnest([0, 1]) AS label, slot FROM variants, feature_slots) slots
    LEFT JOIN examples ON examples.label = slots.label AND fold != variant
    GROUP BY variant, slots.label, slot
), weights AS (
    SELECT *, sum(class_rows) OVER (PARTITION BY variant, slot) AS train_rows,
           ln((feature_sum + 1) / (sum(feature_sum) OVER (PARTITION BY variant, label) + 11)) AS weight
    FROM sums
), models AS (
    SELECT variant, any_value(train_rows)::BIGINT AS train_rows,
           list(weight ORDER BY slot) FILTER (label = 0) AS weights_0,
           list(weight ORDER BY slot) FILTER (label = 1) AS weights_1
    FROM weights GROUP BY variant
), predicted AS (
    SELECT variant, train_rows, label,
           (list_dot_product(features, weights_1)
            > list_dot_product(features, weights_0))::INT AS prediction
    FROM models LEFT JOIN examples ON fold = variant
)
SELECT variant::INT AS fold, train_rows,
       count(*) FILTER (label = 0 AND prediction = 0) AS n00,
       count(*) FILTER (label = 0 AND prediction = 1) AS n01,
       count(*) FILTER (label = 1 AND prediction = 0) AS n10,
       count(*) FILTER (label = 1 AND prediction = 1) AS n11,
       (n00 / nullif(n00 + n01, 0) + n11 / nullif(n10 + n11, 0)) / 2 AS balanced_accuracy
FROM predicted
GROUP BY variant, train_rows
