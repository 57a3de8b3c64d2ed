-- uses: population_scores
WITH classes AS (
    SELECT split, class, count(*) FILTER (label = class) AS true_rows,
           count(*) FILTER (label = class AND prediction = class) AS hits,
           coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS class_precision,
           coalesce(hits / nullif(true_rows, 0), 0) AS class_recall
    FROM (SELECT *, unnest([0, 1]) AS class FROM population_scores)
    GROUP BY split, class
)
SELECT split, sum(true_rows)::BIGINT AS n_rows, sum(hits) / n_rows AS accuracy,
       1 - accuracy AS error_rate,
       sum(true_rows * class_precision) / n_rows AS weighted_precision,
       sum(true_rows * class_recall) / n_rows AS weighted_recall,
       sum(true_rows * IF(hits = 0, 0, 2 / (1 / class_precision + 1 / class_recall))) / n_rows
           AS weighted_f1,
       IF(min(true_rows) > 0, avg(class_recall), arg_max(class, true_rows)) AS auc
FROM classes
GROUP BY split
