-- uses: model_table
WITH marked AS (
    SELECT *, split = 'test' AND accident_index IN (
        SELECT accident_index FROM model_table WHERE split = 'train') AS leaked
    FROM model_table
)
SELECT label, count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'test') AS test_rows, count(*) FILTER (leaked) AS leaked_rows,
       count(DISTINCT accident_index) FILTER (leaked) AS leaked_accidents,
       leaked_rows / nullif(test_rows, 0) AS leaked_share
FROM (VALUES (0), (1)) labels(label) LEFT JOIN marked USING (label)
GROUP BY label
