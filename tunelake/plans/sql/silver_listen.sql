SELECT artist, song, duration, ts, auth, level, city, state, userAgent, gender, registration,
       stateName, date_id
FROM silver_lines
WHERE kind = 'listen'
