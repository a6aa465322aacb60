SELECT ts, level, city, state, userAgent, gender, registration, stateName, date_id
FROM silver_lines
WHERE kind = 'status_change'
