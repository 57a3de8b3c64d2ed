-- uses: casualty_join, csv_casualty_join, feature_slots
WITH counts AS (
    SELECT feature, count(*) FILTER (is_stored) AS old_n, count(*) FILTER (NOT is_stored) AS new_n
    FROM (SELECT true AS is_stored, * FROM casualty_join UNION ALL SELECT false, * FROM csv_casualty_join)
    UNPIVOT INCLUDE NULLS (code FOR feature IN (COLUMNS(* EXCLUDE (
        is_stored, accident_index, vehicle_reference, casualty_reference, accident_severity))))
    GROUP BY feature, code
), gaps AS (
    SELECT *, abs(old_n / nullif(sum(old_n) OVER (PARTITION BY feature), 0)
                  - new_n / nullif(sum(new_n) OVER (PARTITION BY feature), 0)) AS gap
    FROM counts
)
SELECT feature, coalesce(sum(old_n), 0)::BIGINT AS stored_rows,
       coalesce(sum(new_n), 0)::BIGINT AS delivered_rows,
       coalesce(sum(new_n) FILTER (old_n = 0), 0)::BIGINT AS unseen_rows, sum(gap) / 2 AS shift
FROM feature_slots LEFT JOIN gaps USING (feature)
GROUP BY feature
