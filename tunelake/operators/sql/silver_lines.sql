-- Parsed lines with their state's name and their UTC hour and day.
SELECT *, date_trunc('hour', epoch_ms(ts)) AS event_hour, epoch_ms(ts)::DATE AS date_id
FROM parsed_lines LEFT JOIN state_names USING (state)
