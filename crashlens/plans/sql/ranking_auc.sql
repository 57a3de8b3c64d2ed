-- uses: population_scores
-- The Mann-Whitney statistic, from average ranks.
WITH ranked AS (
    SELECT split, label, rank() OVER (PARTITION BY split ORDER BY p_nonfatal)
                         + (count(*) OVER (PARTITION BY split, p_nonfatal) - 1) / 2 AS mid_rank
    FROM population_scores
)
SELECT split, count(*) FILTER (label = 0) AS fatal_rows, count(*) FILTER (label = 1) AS nonfatal_rows,
       (sum(mid_rank * label) - nonfatal_rows * (nonfatal_rows + 1) / 2)
           / nullif(fatal_rows * nonfatal_rows, 0) AS auc
FROM ranked
GROUP BY split
