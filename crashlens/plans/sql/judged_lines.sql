-- uses: split_lines, line_fields
WITH bad_numbers AS (
    SELECT line_id, arg_min(feature, position) AS bad_column
    FROM line_fields
    WHERE field IS NOT NULL AND CASE column_type
        WHEN 'INTEGER' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL
        WHEN 'BIGINT' THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'DOUBLE' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
                           AND isfinite(try_cast(field AS DOUBLE))
        ELSE true END IS NOT TRUE
    GROUP BY line_id
)
SELECT *, CASE WHEN fields IS NULL THEN 'quoting'
               WHEN len(fields) != width THEN 'field_count'
               WHEN bad_column IS NOT NULL THEN 'number' END AS reason
FROM split_lines LEFT JOIN bad_numbers USING (line_id)
