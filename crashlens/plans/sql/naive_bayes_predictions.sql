-- uses: model_table
WITH sums AS (
    SELECT label, slot, count(*) AS class_rows, sum(x) AS feature_sum
    FROM (SELECT label, unnest(features) AS x, generate_subscripts(features, 1) AS slot
          FROM model_table WHERE split = 'train')
    GROUP BY label, slot
), weights AS (
    SELECT label, slot,
           ln((class_rows + 1) / (sum(class_rows) OVER (PARTITION BY slot) + 2)) AS prior,
           ln((feature_sum + 1) / (sum(feature_sum) OVER (PARTITION BY label) + 11)) AS weight
    FROM sums
), model AS (
    SELECT label, any_value(prior) AS prior, list(weight ORDER BY slot) AS weights
    FROM weights GROUP BY label
), scores AS (
    SELECT t.*, fatal.prior + list_dot_product(features, fatal.weights) AS score_0,
           nonfatal.prior + list_dot_product(features, nonfatal.weights) AS score_1
    FROM model_table t, model fatal, model nonfatal
    WHERE split = 'test' AND fatal.label = 0 AND nonfatal.label = 1
)
SELECT accident_index, vehicle_reference, casualty_reference, label, features,
       1 / (1 + exp(score_0 - score_1)) AS p_nonfatal, (score_1 > score_0)::INT AS prediction
FROM scores
