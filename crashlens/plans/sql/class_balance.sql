-- uses: joined_rows
WITH counts AS (
    SELECT CASE accident_severity WHEN 1 THEN 0 WHEN 2 THEN 1 WHEN 3 THEN 1 ELSE accident_severity END AS label,
           count(*) AS n_rows
    FROM joined_rows GROUP BY label
)
SELECT (row_number() OVER (ORDER BY n_rows DESC, label NULLS FIRST))::INT AS frequency_rank,
       label, n_rows, (sum(n_rows) OVER ())::BIGINT AS total_rows, n_rows / total_rows AS share,
       CASE WHEN label IN (0, 1)
            THEN least(1, coalesce((SELECT n_rows FROM counts WHERE label = 0), 0) / n_rows)
       END AS balancing_fraction
FROM counts
