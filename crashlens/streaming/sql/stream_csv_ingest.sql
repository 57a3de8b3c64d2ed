-- uses: judged_lines
SELECT l.file_kind, l.file_name, count(j.line_id) FILTER (reason IS NULL) AS accepted_lines,
       count(reason) AS rejected_lines, count(*) FILTER (j.line_id IS NULL) AS skipped_lines
FROM csv_lines l LEFT JOIN judged_lines j ON j.line_id = l.line_id
GROUP BY l.file_kind, l.file_name
