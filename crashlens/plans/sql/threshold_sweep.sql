-- uses: population_scores
SELECT percent::INT AS threshold_percent,
       count(*) FILTER (label = 0 AND p_nonfatal <= percent / 100) AS flagged_fatal,
       count(*) FILTER (label = 1 AND p_nonfatal <= percent / 100) AS flagged_nonfatal,
       flagged_fatal / nullif(count(*) FILTER (label = 0), 0) AS fatal_recall,
       flagged_nonfatal / nullif(count(*) FILTER (label = 1), 0) AS false_alarm_rate,
       flagged_fatal / nullif(flagged_fatal + flagged_nonfatal, 0) AS fatal_precision
FROM range(101) thresholds(percent)
LEFT JOIN population_scores ON split = 'test'
GROUP BY percent
