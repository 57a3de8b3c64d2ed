-- uses: joined_cells
SELECT feature,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, code NULLS FIRST))::INT
           AS frequency_rank,
       code, count(*) AS n_rows
FROM joined_cells
GROUP BY feature, code
