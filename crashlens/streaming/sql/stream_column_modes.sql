WITH counts AS (
    SELECT received_month, feature, code, count(*) AS n
    FROM (SELECT strftime(received_at, '%Y-%m') AS received_month,
                 * EXCLUDE (accident_index, vehicle_reference, received_at)
          FROM vehicles)
    UNPIVOT INCLUDE NULLS (code FOR feature IN (COLUMNS(* EXCLUDE (received_month))))
    GROUP BY received_month, feature, code
)
SELECT received_month, feature, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (code = -1), 0)::BIGINT AS missing_rows,
       coalesce(sum(n) FILTER (code IS NULL), 0)::BIGINT AS null_rows,
       first(code ORDER BY n DESC, code) FILTER (code != -1) AS known_mode
FROM counts
GROUP BY received_month, feature
