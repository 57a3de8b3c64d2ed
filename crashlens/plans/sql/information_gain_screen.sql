-- uses: joined_cells, table_columns
-- The gain is the mutual information of a column and the label.
WITH cells AS (
    SELECT feature, code, accident_label, count(*) AS n
    FROM (SELECT *, severity > 1 AS accident_label FROM joined_cells WHERE severity IN (0, 1, 2, 3))
    GROUP BY feature, code, accident_label
), terms AS (
    SELECT feature, [code] AS category, n / sum(n) OVER (PARTITION BY feature) AS p,
           p * log2(n * sum(n) OVER (PARTITION BY feature)
                    / (sum(n) OVER (PARTITION BY feature, code)
                       * sum(n) OVER (PARTITION BY feature, accident_label))) AS bits
    FROM cells
)
SELECT feature, count(DISTINCT category) AS n_categories, greatest(coalesce(sum(bits), 0), 0) AS gain_bits
FROM table_columns LEFT JOIN terms USING (feature)
WHERE column_type = 'INTEGER' AND feature != 'accident_severity'
GROUP BY feature
