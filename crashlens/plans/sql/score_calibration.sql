-- uses: population_scores
WITH prior AS (
    SELECT (count(*) FILTER (label = 0) + 1) / (count(*) + 2) AS fatal
    FROM population_scores WHERE split = 'train'
)
SELECT least(floor(p_nonfatal * 10), 9)::INT AS band, count(*) AS n_rows,
       count(*) FILTER (label = 0) AS fatal_rows, avg(1 - label) AS observed_fatal_share,
       avg((1 - p_nonfatal) * fatal / ((1 - p_nonfatal) * fatal + p_nonfatal * (1 - fatal)))
           AS expected_fatal_share
FROM population_scores, prior
WHERE split = 'test'
GROUP BY band
