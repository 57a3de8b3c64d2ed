-- uses: line_fields, table_columns
SELECT c.table_name AS file_kind, c.position::INT AS field_position, c.feature AS column_name,
       CASE count(field)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(field AS INT)) FILTER (regexp_full_match(field, '-?[0-9]+')) THEN 'int'
           WHEN count(try_cast(field AS BIGINT)) FILTER (regexp_full_match(field, '-?[0-9]+')) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?([Ee][+-]?[0-9]+)?'))
               THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(field) AS n_values, count(line_id) - count(field) AS n_null
FROM table_columns c
LEFT JOIN line_fields f ON f.file_kind = c.table_name AND f.position = c.position
GROUP BY c.table_name, c.position, c.feature
