-- uses: population_scores
SELECT prediction, count(*) FILTER (label = 0) AS label_0, count(*) FILTER (label = 1) AS label_1
FROM (VALUES (0), (1)) predictions(prediction)
LEFT JOIN (FROM population_scores WHERE split = 'test') USING (prediction)
GROUP BY prediction
