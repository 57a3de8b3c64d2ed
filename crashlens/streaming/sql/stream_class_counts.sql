-- uses: calendar_days
SELECT strftime(happened_on, '%Y-%m') AS accident_month, IF(accident_severity IN (0, 1), 0, 1) AS label,
       count(*) AS n_rows, count(*) FILTER (received_at::DATE - happened_on > 60) AS late_rows
FROM accidents JOIN calendar_days USING (accident_date)
WHERE accident_severity IN (0, 1, 2, 3)
GROUP BY accident_month, label
