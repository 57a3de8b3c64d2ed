-- uses: balanced_sample, table_columns
WITH cells AS (
    SELECT label, feature, IF(isfinite(x), x, 0) AS x
    FROM (SELECT label, COLUMNS(* EXCLUDE (accident_index, label))::DOUBLE FROM balanced_sample)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (label))))
)
SELECT feature, nullif(corr(x, label), 'NaN') AS correlation,
       coalesce(abs(correlation) > 0.14, false) AS selected
FROM (SELECT DISTINCT feature FROM table_columns
      WHERE column_type != 'VARCHAR' AND feature != 'accident_severity')
LEFT JOIN cells USING (feature)
GROUP BY feature
