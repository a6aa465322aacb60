-- Every log line with the first thing wrong with it, or null.
SELECT line_id, kind, known_kind, log_dir, received_ts, arrival_day,
       CASE WHEN NOT known_kind THEN 'unknown_kind'
            WHEN blank THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN ts IS NULL THEN 'bad_ts'
            WHEN sessionId IS NULL AND json_type(doc, 'sessionId') <> 'NULL'
              OR registration IS NULL AND json_type(doc, 'registration') <> 'NULL'
              OR itemInSession IS NULL AND json_type(doc, 'itemInSession') <> 'NULL'
              OR status IS NULL AND json_type(doc, 'status') <> 'NULL'
              OR duration IS NULL AND json_type(doc, 'duration') <> 'NULL'
              OR lon IS NULL AND json_type(doc, 'lon') <> 'NULL'
              OR lat IS NULL AND json_type(doc, 'lat') <> 'NULL'
              OR success IS NULL AND json_type(doc, 'success') <> 'NULL' THEN 'wrong_type'
            WHEN ts > received_ts + 600000 THEN 'clock_ahead'
       END AS reason,
       line
FROM json_lines LEFT JOIN parsed_lines USING (line_id, kind)
