SELECT ts, page, auth, method, status, level, city, state, userAgent, gender, registration,
       stateName, date_id
FROM silver_lines
WHERE kind = 'page_view'
