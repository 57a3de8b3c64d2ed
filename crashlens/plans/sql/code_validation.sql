-- uses: table_cells
WITH counts AS (
    SELECT feature AS field_name, code, table_name, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM table_cells
    WHERE feature IN (SELECT field_name FROM codebook)
    GROUP BY feature, code, table_name
)
SELECT field_name, code, table_name,
       CASE WHEN code IS NULL THEN 'null' WHEN code = -1 THEN 'missing' ELSE 'unlisted' END AS problem,
       n_rows, share
FROM counts ANTI JOIN codebook USING (field_name, code)
