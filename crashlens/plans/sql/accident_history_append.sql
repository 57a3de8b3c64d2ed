-- uses: csv_accident_load
SELECT CASE WHEN regexp_full_match(accident_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN nullif(year(try_strptime(accident_date, '%d/%m/%Y')), 0)::INT END AS accident_year,
       count(*) FILTER (stored) AS stored_rows, count(*) FILTER (NOT stored) AS delivered_rows,
       count(*) AS total_rows, count(*) FILTER (accident_severity IN (0, 1)) AS fatal_rows
FROM (SELECT accident_date, accident_severity, true AS stored FROM accidents
      UNION ALL
      SELECT accident_date, accident_severity, false FROM csv_accident_load)
GROUP BY accident_year
