SELECT event_hour, level, city, stateName, state, gender, page, method, status::FLOAT AS status,
       auth, userAgent, registration, count(*) AS count
FROM dated_views
WHERE ts IS NOT NULL
GROUP BY ALL
