-- uses: labelled_rows, table_columns
WITH cells AS (
    SELECT label, feature, IF(isfinite(x), x, NULL) AS x
    FROM (SELECT label, COLUMNS(* EXCLUDE (label, accident_index, vehicle_reference, casualty_reference,
                                           accident_date, accident_time, local_authority_highway,
                                           lsoa_of_accident_location, received_at))::DOUBLE
          FROM labelled_rows)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (label))))
)
SELECT feature, nullif(corr(coalesce(x, 0), label), 'NaN') AS correlation_zero,
       nullif(corr(x, label), 'NaN') AS correlation_pairwise, count(x) AS n_pairs
FROM table_columns LEFT JOIN cells USING (feature)
WHERE column_type IN ('INTEGER', 'DOUBLE') AND feature != 'accident_severity'
GROUP BY feature
