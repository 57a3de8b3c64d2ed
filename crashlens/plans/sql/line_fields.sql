-- uses: split_lines, table_columns
SELECT line_id, file_kind, position, feature, column_type, field
FROM (SELECT line_id, file_kind, file_kind AS table_name,
             unnest(fields) AS field, generate_subscripts(fields, 1) AS position
      FROM split_lines WHERE len(fields) = width)
JOIN table_columns USING (table_name, position)
