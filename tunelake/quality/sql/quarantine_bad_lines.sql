SELECT line_id, kind, reason, line
FROM judged_lines
WHERE reason IS NOT NULL
