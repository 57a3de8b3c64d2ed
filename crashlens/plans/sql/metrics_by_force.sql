-- uses: population_scores
SELECT police_force,
       count(*) FILTER (label = 0 AND prediction = 0) AS n00,
       count(*) FILTER (label = 0 AND prediction = 1) AS n01,
       count(*) FILTER (label = 1 AND prediction = 0) AS n10,
       count(*) FILTER (label = 1 AND prediction = 1) AS n11,
       (n00 + n11) / count(*) AS accuracy, n00 / nullif(n00 + n01, 0) AS fatal_recall,
       n00 / nullif(n00 + n10, 0) AS fatal_precision,
       (n00 / nullif(n00 + n01, 0) + n11 / nullif(n10 + n11, 0)) / 2 AS balanced_accuracy
FROM population_scores
WHERE split = 'test'
GROUP BY police_force
