-- uses: joined_cells, value_frequencies, table_columns
WITH imputed AS (
    SELECT feature, c.code, IF(c.code = -1, top.code, c.code) AS after, true AS present
    FROM joined_cells c JOIN value_frequencies top USING (feature)
    WHERE frequency_rank = 1
)
SELECT feature, count(present) FILTER (code = -1) AS missing_before,
       count(present) FILTER (code IS NULL) AS null_before,
       count(present) FILTER (after = -1) AS missing_after,
       count(present) FILTER (after IS NULL) AS null_after, missing_after = 0 AS passed
FROM table_columns LEFT JOIN imputed USING (feature)
WHERE column_type = 'INTEGER'
GROUP BY feature
