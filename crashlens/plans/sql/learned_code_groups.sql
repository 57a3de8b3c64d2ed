-- uses: joined_cells
-- Every cut's correlation is computed from the rows themselves.
WITH cells AS (
    SELECT feature, code, (severity > 1)::INT AS accident_label,
           count_if(severity <= 1) OVER of_code / count(*) OVER of_code AS fatal_share
    FROM joined_cells
    WHERE severity IN (0, 1, 2, 3)
      AND feature IN (SELECT field_name FROM codebook) AND feature != 'accident_severity'
    WINDOW of_code AS (PARTITION BY feature, code)
), cuts AS (
    SELECT feature, cut, corr((fatal_share > cut)::INT, accident_label) AS correlation
    FROM cells JOIN (SELECT DISTINCT feature, fatal_share AS cut FROM cells) USING (feature)
    GROUP BY feature, cut
    HAVING cut < max(fatal_share)
), chosen AS (
    SELECT feature, max(cut) AS cut, arg_max(correlation, cut) AS correlation
    FROM (SELECT * FROM cuts QUALIFY correlation <= min(correlation) OVER (PARTITION BY feature) + 1e-12)
    GROUP BY feature
)
SELECT DISTINCT feature, code, fatal_share, coalesce(fatal_share > cut, false)::INT AS flag, correlation
FROM cells LEFT JOIN chosen USING (feature)
