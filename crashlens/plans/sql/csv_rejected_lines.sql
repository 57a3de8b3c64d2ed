-- uses: judged_lines
SELECT line_id, file_kind, line_text, reason, bad_column FROM judged_lines WHERE reason IS NOT NULL
