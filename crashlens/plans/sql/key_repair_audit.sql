WITH orphans AS (
    SELECT table_name, upper(trim(accident_index)) IN (
               SELECT upper(trim(accident_index)) FROM accidents WHERE accident_index IS NOT NULL
           ) AS repairable
    FROM (SELECT 'vehicles' AS table_name, accident_index FROM vehicles
          UNION ALL
          SELECT 'casualties', accident_index FROM casualties)
    ANTI JOIN accidents USING (accident_index)
    WHERE accident_index IS NOT NULL
)
SELECT table_name, count(repairable) AS orphan_rows, count(*) FILTER (repairable) AS repairable_rows,
       repairable_rows / nullif(orphan_rows, 0) AS repairable_share
FROM (VALUES ('vehicles'), ('casualties')) children(table_name) LEFT JOIN orphans USING (table_name)
GROUP BY table_name
