-- Log lines with `doc`: the line if it is one JSON object, otherwise null.
SELECT *,
       epoch_ms(received_ts)::DATE AS arrival_day,
       regexp_full_match(line, '[ \t]*') AS blank,
       kind IN ('auth', 'listen', 'page_view', 'status_change') AS known_kind,
       CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS doc
FROM log_lines
