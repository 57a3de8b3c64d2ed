-- uses: table_cells, table_columns
SELECT table_name, feature,
       first(code ORDER BY n DESC, code NULLS FIRST) AS mode_value,
       coalesce(max(n), 0) AS mode_rows,
       first(code ORDER BY n DESC, code) FILTER (code != -1) AS known_mode,
       coalesce(max(n) FILTER (code != -1), 0) AS known_mode_rows
FROM table_columns
LEFT JOIN (SELECT table_name, feature, code, count(*) AS n FROM table_cells GROUP BY ALL)
    USING (table_name, feature)
WHERE column_type = 'INTEGER'
GROUP BY table_name, feature
