-- The delivered records with their unquoted fields; fields is null if the quoting is broken.
SELECT line_id, file_kind, file_name, line_text,
       CASE file_kind WHEN 'accidents' THEN 30 WHEN 'vehicles' THEN 22 ELSE 14 END AS width,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
            THEN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
                 .list_transform(lambda f: nullif(IF(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''))
       END AS fields
FROM csv_lines
WHERE file_kind IN ('accidents', 'vehicles', 'casualties')
  AND line_text != ''
  AND NOT regexp_matches(line_text, '^\x{FEFF}?Accident_Index')
