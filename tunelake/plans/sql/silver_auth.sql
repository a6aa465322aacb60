SELECT ts, level, city, state, userAgent, gender, registration, success, stateName, date_id
FROM silver_lines
WHERE kind = 'auth'
