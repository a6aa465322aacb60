SELECT kind, arrival_day, line
FROM json_lines
WHERE known_kind AND NOT blank
